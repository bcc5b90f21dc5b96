"""Feature transforms that are fitted on training data and then applied to any dataset without refitting."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.numeric import evaluate_once, double_literal
from foldwise.functions.vectors import (
    NORMS,
    element_exprs,
    norm_sql,
    array_from_exprs,
    weighted_sum_sql,
)
from foldwise.operators.learners import ALL_ROWS, feature_width, assemble_features
from foldwise.operators.moments import (
    Covariance,
    compute_covariances,
    compute_min_max,
    compute_quartiles,
    compute_summaries,
)
from foldwise.runtime import map_concurrently

# Feature scalers, in tie-breaking order.
SCALERS = ("none", "max_abs", "min_max", "robust", "standard", *NORMS)
# Above this many features, unrolled rescaling generates a method that is too large for the JVM to compile.
_MAX_UNROLLED_FEATURES = 32


@dataclass(frozen=True, eq=False)
class Transform:
    """Identity transform. Subclasses implement their formula both in SQL and on a task's NumPy matrix."""

    def terms(self, exprs: Sequence[str]) -> list[str]:
        """Return SQL expressions for the output features, given those of the input features."""
        return list(exprs)

    def matrix(self, features: np.ndarray) -> np.ndarray:
        """Transform the feature matrix of a batch of rows."""
        return features

    def transform(self, df: DataFrame, output_col: str = "features") -> DataFrame:
        """Transform `features` and store the result in `output_col`."""
        return df.withColumn(
            output_col,
            assemble_features(
                self.terms(element_exprs("features", feature_width(df))), output_col
            ),
        )


@dataclass(frozen=True, eq=False)
class Rescale(Transform):
    """Computes `(x - shift) / scale` per feature. A feature without statistics becomes null."""

    shift: np.ndarray
    scale: np.ndarray

    @classmethod
    def of(cls, shift: np.ndarray, scale: np.ndarray) -> "Rescale":
        """Build a scaler, replacing zeros in `scale` with 1 to avoid division by zero."""
        return cls(shift, np.where(scale == 0, 1.0, scale))

    def terms(self, exprs):
        return [
            (
                "NULL"
                if np.isnan(scale)
                else f"({expr} - {double_literal(shift)}) / {double_literal(scale)}"
            )
            for expr, shift, scale in zip(exprs, self.shift, self.scale, strict=True)
        ]

    def matrix(self, features):
        return (features - self.shift) / self.scale

    def transform(self, df, output_col="features"):
        width = feature_width(df)
        if (
            width <= _MAX_UNROLLED_FEATURES
            or width != len(self.scale)
            or np.isnan(self.scale).any()
        ):
            return super().transform(df, output_col)
        shift, scale = (
            array_from_exprs(map(double_literal, values))
            for values in (self.shift, self.scale)
        )
        scaled = F.transform(
            "features", lambda value, index: (value - shift[index]) / scale[index]
        )
        return df.withColumn(
            output_col, scaled.alias(output_col, metadata={"width": width})
        )


@dataclass(frozen=True, eq=False)
class Normalize(Transform):
    """Divides each row by its `l1`, `l2` or `max` norm. All-zero rows are left unchanged."""

    kind: str

    def matrix(self, features):
        norms = np.linalg.norm(
            features,
            {"l1": 1, "l2": 2, "max": np.inf}[self.kind],
            axis=1,
            keepdims=True,
        )
        return features / np.where(norms == 0, 1.0, norms)

    def transform(self, df, output_col="features"):
        width = feature_width(df)
        with_norm_df = df.withColumn(
            "_norm",
            evaluate_once(
                F.expr(norm_sql(element_exprs("features", width), self.kind))
            ),
        )
        scaled = F.expr("transform(features, value -> value / _norm)").alias(
            output_col, metadata={"width": width}
        )
        return with_norm_df.withColumn(output_col, scaled).drop("_norm")


@dataclass(frozen=True, eq=False)
class QuadraticFeatures(Transform):
    """Degree-2 polynomial expansion: x_i * x_j for i <= j with x_0 = 1, giving bias, linear and quadratic terms."""

    @staticmethod
    def pairs(width: int) -> list[tuple[int, int]]:
        """Return the index pair (i, j) of each output feature."""
        return [(i, j) for i in range(width + 1) for j in range(i, width + 1)]

    def terms(self, exprs):
        factors = ["1D", *exprs]
        return [f"{factors[i]} * {factors[j]}" for i, j in self.pairs(len(exprs))]

    def matrix(self, features):
        factors = np.column_stack([np.ones(len(features)), features])
        left_indices, right_indices = np.triu_indices(factors.shape[1])
        return factors[:, left_indices] * factors[:, right_indices]


@dataclass(frozen=True, eq=False)
class Project(Transform):
    """Projects mean-centred features onto the rows of `axes`."""

    mean: np.ndarray
    axes: np.ndarray

    @classmethod
    def principal(cls, covariance: Covariance, n_components: int) -> "Project":
        """Build a PCA projection, with each component signed so that its largest-magnitude loading is positive."""
        variance_order = np.argsort(
            -np.linalg.norm(covariance.root, axis=0), kind="stable"
        )
        axes = np.linalg.svd(covariance.root[:, variance_order]).Vh[
            :n_components, np.argsort(variance_order)
        ]
        largest_loadings = axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)]
        return cls(covariance.mean, axes * np.sign(largest_loadings)[:, None])

    def terms(self, exprs):
        centred = [
            f"{expr} - {double_literal(mean)}"
            for expr, mean in zip(exprs, self.mean, strict=True)
        ]
        return [weighted_sum_sql(centred, axis) for axis in self.axes]

    def matrix(self, features):
        return (features - self.mean) @ self.axes.T


@dataclass(frozen=True, eq=False)
class Impute(Transform):
    """Replaces null, NaN and infinite features with `fill`, or with null where the fill value is NaN."""

    fill: np.ndarray

    def terms(self, exprs):
        return [
            f"if(abs({expr}) < double('inf'), {expr}, {'NULL' if np.isnan(fill) else double_literal(fill)})"
            for expr, fill in zip(exprs, self.fill, strict=True)
        ]

    def matrix(self, features):
        return np.where(np.isfinite(features), features, self.fill)


@dataclass(frozen=True, eq=False)
class ChainedTransform(Transform):
    """Applies two transforms in sequence, the second having been fitted on the output of the first."""

    first: Transform
    then: Transform

    def matrix(self, features):
        return self.then.matrix(self.first.matrix(features))

    def transform(self, df, output_col="features"):
        backup_col = f"_before_{output_col}"
        transformed_df = self.then.transform(
            self.first.transform(df.withColumn(backup_col, df["features"])), output_col
        )
        return (
            transformed_df.drop(backup_col)
            if output_col == "features"
            else transformed_df.drop("features").withColumnRenamed(
                backup_col, "features"
            )
        )


def _build_max_abs_scaler(ends: np.ndarray) -> Transform:
    return Rescale.of(np.zeros(ends.shape[1]), np.abs(ends).max(axis=0))


def _build_robust_scaler(cuts: np.ndarray) -> Transform:
    return Rescale.of(cuts[1], cuts[2] - cuts[0])


# Maps each transform name to (function computing its statistics or None, builder taking those statistics).
_TRANSFORM_BUILDERS = {
    "none": (None, lambda _: Transform()),
    "max_abs": (compute_min_max, _build_max_abs_scaler),
    "min_max": (compute_min_max, lambda ends: Rescale.of(ends[0], ends[1] - ends[0])),
    "standard": (
        compute_summaries,
        lambda summary: Rescale.of(summary.mean, summary.deviation),
    ),
    "impute": (compute_summaries, lambda summary: Impute(summary.mean)),
    "robust": (compute_quartiles, _build_robust_scaler),
    "robust_approx": (partial(compute_quartiles, exact=False), _build_robust_scaler),
    "l1": (None, lambda _: Normalize("l1")),
    "l2": (None, lambda _: Normalize("l2")),
    "max": (None, lambda _: Normalize("max")),
    "quadratic": (None, lambda _: QuadraticFeatures()),
    "pca": (
        compute_covariances,
        lambda covariance, n_components="5": Project.principal(
            covariance, int(n_components)
        ),
    ),
}


def fit_transforms(
    df: DataFrame, names: Sequence[str], subsets: Sequence[str] = (ALL_ROWS,)
) -> dict[str, list[Transform]]:
    """Fit the named transforms on each subset, computing shared statistics only once.

    Valid names are those in `SCALERS`, 'robust_approx', 'impute', 'quadratic' and 'pca:<components>'.
    Names joined by '>' form a chain, in which each step is fitted on the output of the previous steps.
    """
    chains = {name: name.split(">") for name in names}
    first_steps = _fit_single_transforms(
        df, list({steps[0] for steps in chains.values()}), subsets
    )

    def append_step(subset: str, fitted: Transform, step: str) -> Transform:
        return ChainedTransform(
            fitted, fit_transform(fitted.transform(df.filter(subset)), step)
        )

    def fit_chain(steps: list[str]) -> list[Transform]:
        def fit_remaining_steps(subset_index: int) -> Transform:
            return reduce(
                partial(append_step, subsets[subset_index]),
                steps[1:],
                first_steps[steps[0]][subset_index],
            )

        return (
            map_concurrently(df.sparkSession, fit_remaining_steps, range(len(subsets)))
            if steps[1:]
            else first_steps[steps[0]]
        )

    return {name: fit_chain(steps) for name, steps in chains.items()}


def _fit_single_transforms(
    df: DataFrame, names: Sequence[str], subsets: Sequence[str]
) -> dict[str, list[Transform]]:
    parsed = {name: name.split(":") for name in names}
    unknown = [
        name for name, (kind, *_) in parsed.items() if kind not in _TRANSFORM_BUILDERS
    ]
    if unknown:
        raise ValueError(
            f"unknown transforms {unknown}; choose from {list(_TRANSFORM_BUILDERS)}"
        )
    stats_fns = list(
        {_TRANSFORM_BUILDERS[kind][0] for kind, *_ in parsed.values()} - {None}
    )
    stats_by_fn = dict(
        zip(
            stats_fns,
            map_concurrently(
                df.sparkSession, lambda stats_fn: stats_fn(df, subsets), stats_fns
            ),
        )
    )
    stats_by_fn[None] = [None] * len(subsets)
    fitted = {}
    for name, (kind, *params) in parsed.items():
        stats_fn, build = _TRANSFORM_BUILDERS[kind]
        fitted[name] = [build(stats, *params) for stats in stats_by_fn[stats_fn]]
    return fitted


def fit_transform(df: DataFrame, name: str) -> Transform:
    """Fit one transform on all rows."""
    return fit_transforms(df, [name])[name][0]

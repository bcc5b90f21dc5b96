"""Gaussian naive Bayes, fitted on any number of subsets with a single grouped aggregation."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import functions as F

from foldwise.functions.numeric import double_literal
from foldwise.functions.vectors import element_exprs, map_classes, sum_sql
from foldwise.operators.learners import (
    FormulaModel,
    Learner,
    class_count,
    feature_width,
    explode_subsets,
)
from foldwise.operators.moments import describe_features

# Fraction of the largest feature variance, computed over all classes, that is added to every variance.
VARIANCE_SMOOTHING = 1e-9
# Z-scores up to this magnitude can be squared without overflow. Beyond it, one class has probability 1 anyway.
_MAX_SAFE_MAGNITUDE = 1e100


@dataclass(frozen=True, eq=False)
class GaussianBayesModel(FormulaModel):
    """Class priors, plus means and standard deviations of shape (classes, features).

    If squaring a row's distances would overflow, they are all divided by a common scale factor, which preserves
    the ranking of its class scores.
    """

    priors: np.ndarray
    means: np.ndarray
    deviations: np.ndarray

    def _offsets(self) -> np.ndarray:
        log_priors = np.log(
            self.priors, out=np.full(len(self.priors), -1e300), where=self.priors > 0
        )
        return log_priors - np.log(self.deviations).sum(axis=1)

    def _centre_and_pace(self) -> tuple[np.ndarray, np.ndarray]:
        return self.priors @ self.means, 1 / _MAX_SAFE_MAGNITUDE / self.deviations.min(
            axis=0
        )

    @property
    def classes(self):
        return len(self.priors)

    def scores(self, df, output_col):
        feature_exprs = element_exprs("features", self.means.shape[1])

        def class_score_sql(
            _: str, class_params: Sequence[str], inputs: Sequence[str]
        ) -> str:
            scale = inputs[-1]
            feature_params = zip(inputs, class_params[1:], class_params[len(inputs) :])
            squared_z_scores = [
                f"pow(({x} / {scale} - {mean} / {scale}) / {stddev}, 2)"
                for x, mean, stddev in feature_params
            ]
            return f"{class_params[0]} - 0.5D * {sum_sql(squared_z_scores)}"

        scale_exprs = (
            f"abs({x} - {double_literal(centre)}) * {double_literal(inv_limit)}"
            for x, centre, inv_limit in zip(feature_exprs, *self._centre_and_pace())
        )
        with_scale_df = df.withColumn(
            "_factor", F.expr(f"greatest(1D, {', '.join(scale_exprs)})")
        )
        parameters = np.column_stack([self._offsets(), self.means, self.deviations])
        return with_scale_df.withColumn(
            output_col,
            map_classes(parameters, [*feature_exprs, "_factor"], class_score_sql),
        ).drop("_factor")

    def score_matrix(self, features):
        centre, inv_limit = self._centre_and_pace()
        scale = (np.abs(features - centre) * inv_limit).max(axis=1, initial=1.0)[
            :, None, None
        ]
        z_scores = (features[:, None, :] - self.means) / scale / self.deviations
        return self._offsets() - 0.5 * np.einsum("rcf,rcf->rc", z_scores, z_scores)

    def log_odds_polynomial(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the constant, linear and quadratic coefficients of the log odds for a binary model."""
        constant = self._offsets() - 0.5 * ((self.means / self.deviations) ** 2).sum(
            axis=1
        )
        linear = self.means / self.deviations**2
        quadratic = -0.5 / self.deviations**2
        return (
            constant[1] - constant[0],
            linear[1] - linear[0],
            quadratic[1] - quadratic[0],
        )


@dataclass(frozen=True)
class GaussianBayes(Learner):
    """Gaussian naive Bayes with empirical priors. A class absent from the training data has probability 0."""

    smoothing: float = VARIANCE_SMOOTHING

    def model(
        self, class_counts: np.ndarray, means: np.ndarray, stddevs: np.ndarray
    ) -> GaussianBayesModel:
        """Build a model from per-class counts, means and population standard deviations."""
        if not class_counts.any():
            raise ValueError("there are no rows to fit on")
        priors = class_counts / class_counts.sum()
        overall_stddevs = np.hypot.reduce(
            np.sqrt(priors)[:, None] * np.hypot(stddevs, means - priors @ means)
        )
        has_variance = stddevs.any() or np.ptp(means[class_counts > 0], axis=0).any()
        smoothing_stddev = (
            np.sqrt(self.smoothing) * overall_stddevs.max() if has_variance else 1.0
        )
        return GaussianBayesModel(priors, means, np.hypot(stddevs, smoothing_stddev))

    def fit_each(self, df, subsets):
        stats = np.zeros((len(subsets), 3, class_count(df), feature_width(df)))
        for row in describe_features(
            explode_subsets(df, subsets), ["subset", "label"]
        ).collect():
            stats[row.subset, :, row.label, row.feature] = (
                row.n,
                row.mean,
                row.deviation,
            )
        return [
            self.model(counts[:, 0], means, stddevs) for counts, means, stddevs in stats
        ]

    @staticmethod
    def block_sums(
        features: np.ndarray, labels: np.ndarray, num_classes: int = 2
    ) -> np.ndarray:
        """Compute per-class sufficient statistics (count, sum and sum of squares), which are additive across blocks."""
        one_hot = 1.0 * (labels == np.arange(num_classes)[:, None])
        return np.array(
            [
                one_hot @ np.ones_like(features),
                one_hot @ features,
                one_hot @ (features * features),
            ]
        )

    def from_sums(self, sums: np.ndarray) -> GaussianBayesModel:
        """Build a model from aggregated `block_sums` results."""
        means, mean_squares = sums[1:] / np.maximum(sums[0], 1)
        return self.model(
            sums[0, :, 0], means, np.sqrt(np.maximum(mean_squares - means * means, 0))
        )

    def fit_block(self, features: np.ndarray, labels: np.ndarray) -> GaussianBayesModel:
        """Fit a binary model on an in-memory block of bounded size."""
        return self.from_sums(self.block_sums(features, labels))

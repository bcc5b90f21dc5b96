"""Logistic regression and linear support vector classifiers, with multiple fits sharing each data pass."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldwise.functions.numeric import double_literal
from foldwise.functions.vectors import element_exprs, map_classes, sum_sql
from foldwise.operators.learners import (
    ALL_ROWS,
    FormulaModel,
    Learner,
    class_sizes,
    feature_width,
    require_two_classes,
)
from foldwise.operators.newton import (
    Loss,
    logistic_loss,
    loss_sums,
    minimise,
    minimise_block,
    ridge_penalty,
    squared_hinge_loss,
    with_intercept,
)
from foldwise.operators.passes import (
    TreeAggregator,
    with_subset_flags,
    split_batch_by_subset,
)
from foldwise.operators.transforms import Transform

IDENTITY_TRANSFORM = Transform()
# After an overflow, a feature is rescaled if its sum of sqrt(abs(value)) exceeds this threshold.
_MAX_UNSCALED_MAGNITUDE = 1e50


class LinearProblem(NamedTuple):
    """Minimise `c * summed loss + 0.5 * summed squared weights` over a subset; the intercept is not penalised.

    The target is `label == positive`, or the label itself if `positive` is None.
    """

    loss: Loss
    c: float
    subset: str = ALL_ROWS
    transform: Transform = IDENTITY_TRANSFORM
    positive: int | None = None
    class_weights: np.ndarray | None = None

    def sums(
        self, design: np.ndarray, labels: np.ndarray, coefficients: np.ndarray
    ) -> np.ndarray:
        """Compute the `loss_sums` of a batch at the given coefficients."""
        target = (
            labels if self.positive is None else (labels == self.positive).astype(float)
        )
        sample_weight = (
            1.0 if self.class_weights is None else self.class_weights[labels]
        )
        return loss_sums(design, target, sample_weight, self.loss, coefficients)


def solve_linear(
    df: DataFrame, problems: Sequence[LinearProblem], tolerance: float = 1e-9
) -> list[np.ndarray]:
    """Return the fitted intercept and weights for each problem. All problems share each data pass.

    If squaring a feature overflows, the problems are solved again with that feature scaled down.
    """
    subsets = list(dict.fromkeys(problem.subset for problem in problems))
    aggregator = TreeAggregator(with_subset_flags(df, subsets))

    def iter_design_matrices(
        indexes: Iterable[int], batch: pa.RecordBatch
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        blocks = dict(zip(subsets, split_batch_by_subset(batch)))
        indexes_by_design = defaultdict(list)
        for index in indexes:
            indexes_by_design[problems[index].subset, problems[index].transform].append(
                index
            )
        for (subset, transform), group_indexes in indexes_by_design.items():
            features, labels = blocks[subset]
            design = with_intercept(transform.matrix(features))
            yield from ((index, design, labels) for index in group_indexes)

    def compute_loss_sums(
        iterates: dict[int, np.ndarray], scales: list | None, batch: pa.RecordBatch
    ) -> list[np.ndarray]:
        sums = {}
        for index, design, labels in iter_design_matrices(iterates, batch):
            sums[index] = problems[index].sums(
                design / scales[index] if scales else design, labels, iterates[index]
            )
        return [sums[index] for index in iterates]

    def compute_sqrt_sums(batch: pa.RecordBatch) -> list[np.ndarray]:
        sqrt_sums = {
            index: np.sqrt(abs(design)).sum(axis=0)
            for index, design, _ in iter_design_matrices(range(len(problems)), batch)
        }
        return [sqrt_sums[index] for index in range(len(problems))]

    dummy_row = np.zeros((1, feature_width(df)))
    penalties = [
        ridge_penalty(problem.transform.matrix(dummy_row).shape[1], problem.c)
        for problem in problems
    ]
    try:
        return minimise(
            lambda iterates: aggregator.total(
                partial(compute_loss_sums, iterates, None)
            ),
            penalties,
            tolerance,
        )
    except OverflowError:
        scales = [
            np.where(sqrt_sums > _MAX_UNSCALED_MAGNITUDE, sqrt_sums, 1.0)
            for sqrt_sums in aggregator.total(compute_sqrt_sums)
        ]
    penalties = [penalty / scale / scale for penalty, scale in zip(penalties, scales)]
    solutions = minimise(
        lambda iterates: aggregator.total(partial(compute_loss_sums, iterates, scales)),
        penalties,
        tolerance,
    )
    return [solution / scale for solution, scale in zip(solutions, scales)]


def linear_score_sql(coefficients: Sequence[str], terms: Sequence[str]) -> str:
    """Build the SQL for an intercept plus weighted terms. Coefficients are SQL expressions, intercept first."""
    pairs = zip(coefficients[1:], terms, strict=True)
    return sum_sql(
        [
            coefficients[0],
            *(
                f"{weight} * ({term})"
                for weight, term in pairs
                if weight != double_literal(0)
            ),
        ]
    )


@dataclass(frozen=True, eq=False)
class LinearModel(FormulaModel):
    """A model with one linear score per class; each row of `coefficients` is the intercept followed by the weights."""

    coefficients: np.ndarray

    @property
    def classes(self):
        return len(self.coefficients)

    def scores(self, df, output_col):
        terms = element_exprs("features", self.coefficients.shape[1] - 1)
        return df.withColumn(
            output_col,
            map_classes(
                self.coefficients, terms, lambda _, coefs, x: linear_score_sql(coefs, x)
            ),
        )

    def score_matrix(self, features):
        # Unlike matmul, einsum rounds every row the same way, so identical rows get identical scores.
        return (
            np.einsum("rf,cf->rc", features, self.coefficients[:, 1:])
            + self.coefficients[:, 0]
        )

    def log_odds_polynomial(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the constant, linear and quadratic coefficients of the log odds. For binary models only."""
        coef_diff = self.coefficients[1] - self.coefficients[0]
        return coef_diff[0], coef_diff[1:], np.zeros(len(coef_diff) - 1)


@dataclass(frozen=True)
class LinearClassifier(Learner):
    """L2-regularised linear classifier with inverse regularisation strength `c`; multiclass uses one-vs-rest.

    `balanced` weights each row by n_rows / (n_classes * rows in its class).
    """

    c: float = 1.0
    balanced: bool = False

    # Binary classification solves a single problem; the class 0 score is the class 1 score times this factor.
    mirror = 0.0
    loss = staticmethod(logistic_loss)

    def problems(
        self,
        subset: str,
        class_counts: np.ndarray,
        transform: Transform = IDENTITY_TRANSFORM,
    ) -> list[LinearProblem]:
        """Build the optimisation problems for a subset with the given class counts."""
        class_weights = (
            class_counts.sum()
            / (np.count_nonzero(class_counts) * np.maximum(class_counts, 1))
            if self.balanced
            else None
        )
        positive_labels = (
            [1] if len(class_counts) == 2 else np.flatnonzero(class_counts)
        )
        return [
            LinearProblem(
                self.loss, self.c, subset, transform, int(label), class_weights
            )
            for label in positive_labels
        ]

    def model(
        self, solutions: Sequence[np.ndarray], class_counts: np.ndarray
    ) -> LinearModel:
        """Build a model from the solutions to `problems`. A class with no training rows is never predicted."""
        if len(class_counts) == 2:
            return LinearModel(np.array([self.mirror * solutions[0], solutions[0]]))
        coefficients = np.zeros((len(class_counts), len(solutions[0])))
        coefficients[:, 0] = -1e300
        coefficients[class_counts > 0] = solutions
        return LinearModel(coefficients)

    def fit_each(self, df, subsets):
        class_counts = class_sizes(df, subsets)
        return fit_linear(
            df,
            [
                (self, subset, counts, IDENTITY_TRANSFORM)
                for subset, counts in zip(subsets, class_counts)
            ],
        )

    def fit_block(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        frequencies=1.0,
        n_classes: int = 2,
    ) -> LinearModel:
        """Fit on a bounded in-memory block, using `frequencies` as per-row frequency weights."""
        class_counts = np.bincount(
            labels, np.broadcast_to(frequencies, labels.shape), n_classes
        )
        design = with_intercept(features)
        penalty = ridge_penalty(features.shape[1], self.c)
        solutions = []
        for problem in self.problems(ALL_ROWS, class_counts):
            sample_weight = (
                frequencies
                if problem.class_weights is None
                else frequencies * problem.class_weights[labels]
            )
            solutions.append(
                minimise_block(
                    design,
                    1.0 * (labels == problem.positive),
                    sample_weight,
                    self.loss,
                    penalty,
                )
            )
        return self.model(solutions, class_counts)


class Logistic(LinearClassifier):
    """Logistic regression."""


class LinearSvc(LinearClassifier):
    """Maximum-margin classifier with squared hinge loss. Its scores are margins, not log odds."""

    mirror = -1.0
    loss = staticmethod(squared_hinge_loss)


def fit_linear(
    df: DataFrame,
    fit_specs: Sequence[tuple[LinearClassifier, str, np.ndarray, Transform]],
    tolerance: float = 1e-9,
) -> list[LinearModel]:
    """Fit one model per (learner, subset, class counts, feature transform) tuple."""
    for _, _, class_counts, _ in fit_specs:
        require_two_classes(class_counts)
    problem_groups = [
        learner.problems(subset, class_counts, transform)
        for learner, subset, class_counts, transform in fit_specs
    ]
    all_problems = [problem for group in problem_groups for problem in group]
    solutions = iter(solve_linear(df, all_problems, tolerance) if all_problems else [])
    return [
        learner.model([next(solutions) for _ in group], class_counts)
        for (learner, _, class_counts, _), group in zip(fit_specs, problem_groups)
    ]

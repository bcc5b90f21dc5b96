"""Per-feature statistics of labelled rows, computed for multiple subsets in one job."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.numeric import is_finite, double_literal
from foldwise.operators.learners import ALL_ROWS, feature_width, explode_subsets
from foldwise.operators.passes import (
    TreeAggregator,
    with_subset_flags,
    split_batch_by_subset,
)
from foldwise.operators.ranking import exact_quantiles

QUARTILES = (0.25, 0.5, 0.75)
# If a moment overflows, it is computed on values divided by this factor and then scaled back.
_LARGE_UNIT = double_literal(2.0**600)
# Correlation matrix eigenvalues below this threshold have lost too much precision.
_MIN_EIGENVALUE = 1e-6


class FeatureSummary(NamedTuple):
    """Statistics of each feature's finite values; NaN for a feature that has none."""

    low: np.ndarray
    high: np.ndarray
    mean: np.ndarray
    deviation: np.ndarray


class Covariance(NamedTuple):
    """Feature means and a matrix `root` such that `root.T @ root` is the population covariance matrix.

    The factored form keeps small variances accurate even when another is twenty orders of magnitude larger.
    """

    mean: np.ndarray
    root: np.ndarray


def explode_finite_values(rows: DataFrame, *keep: str) -> DataFrame:
    """Return one row per finite feature `value`, with the feature's index in `feature`."""
    return rows.select(
        *keep, F.posexplode("features").alias("feature", "value")
    ).filter(is_finite("value"))


def describe_features(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute `n`, `low`, `high`, `mean` and population standard `deviation` per group and `feature`.

    The mean and standard deviation of a constant feature are exact.
    """

    def safe_moment_sql(agg: str) -> str:
        return f"if(abs({agg}(value)) < double('inf'), {agg}(value), {agg}(value / {_LARGE_UNIT}) * {_LARGE_UNIT})"

    return (
        explode_finite_values(rows, *by)
        .groupBy(*by, "feature")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
            F.expr(
                f"if(min(value) = max(value), min(value), {safe_moment_sql('avg')}) AS mean"
            ),
            F.expr(
                f"if(min(value) = max(value), 0D, {safe_moment_sql('stddev_pop')}) AS deviation"
            ),
        )
    )


def compute_summaries(
    rows: DataFrame, subsets: Sequence[str] = (ALL_ROWS,)
) -> list[FeatureSummary]:
    """Return a `FeatureSummary` for each subset."""
    stats = np.full(
        (len(subsets), len(FeatureSummary._fields), feature_width(rows)), np.nan
    )
    for row in describe_features(explode_subsets(rows, subsets), ["subset"]).collect():
        stats[row.subset, :, row.feature] = [
            row[name] for name in FeatureSummary._fields
        ]
    return [FeatureSummary(*subset_stats) for subset_stats in stats]


def compute_min_max(
    rows: DataFrame, subsets: Sequence[str] = (ALL_ROWS,)
) -> list[np.ndarray]:
    """Return a (2, n_features) array of finite minima and maxima per subset; NaN if a feature has no finite values."""
    bounds = np.full((len(subsets), 2, feature_width(rows)), np.nan)
    grouped = explode_finite_values(explode_subsets(rows, subsets), "subset").groupBy(
        "subset", "feature"
    )
    for subset, feature, *min_max in grouped.agg(
        F.min("value"), F.max("value")
    ).collect():
        bounds[subset, :, feature] = min_max
    return list(bounds)


def approximate_quartiles(
    rows: DataFrame, by: Sequence[str] = (), rank_error: float = 1e-4
) -> DataFrame:
    """Compute the count `n` and approximate `quantiles` of finite values per group and `feature`, without a sort."""
    sketch = F.percentile_approx("value", list(QUARTILES), round(1 / rank_error))
    return (
        explode_finite_values(rows, *by)
        .groupBy(*by, "feature")
        .agg(F.count("*").alias("n"), sketch.alias("quantiles"))
    )


def compute_quartiles(
    rows: DataFrame, subsets: Sequence[str] = (ALL_ROWS,), exact: bool = True
) -> list[np.ndarray]:
    """Return a (3, n_features) array of quartiles for each subset."""
    quartiles = np.full((len(subsets), len(QUARTILES), feature_width(rows)), np.nan)
    exploded_df = explode_subsets(rows, subsets)
    if exact:
        quartiles_df = exact_quantiles(
            explode_finite_values(exploded_df, "subset"),
            "value",
            ["subset", "feature"],
            QUARTILES,
        )
    else:
        quartiles_df = approximate_quartiles(exploded_df, ["subset"])
    for row in quartiles_df.collect():
        quartiles[row.subset, :, row.feature] = row.quantiles
    return list(quartiles)


def _decompose_covariance(
    cov_matrix: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the standard deviations, and the eigenvalues and eigenvectors of the correlation matrix."""
    stddevs = np.sqrt(np.diag(cov_matrix))
    scale = np.where(stddevs > 0, stddevs, 1.0)
    eigenvalues, eigenvectors = np.linalg.eigh(
        cov_matrix / np.outer(scale, scale) + np.diag(stddevs == 0)
    )
    return stddevs, np.maximum(eigenvalues, 0), eigenvectors


def compute_covariances(
    rows: DataFrame, subsets: Sequence[str] = (ALL_ROWS,)
) -> list[Covariance]:
    """Compute each subset's covariance in two passes: the means first, then the centred cross-products.

    If features are nearly collinear, a third pass recomputes the covariance in the eigenbasis from the second.
    """
    aggregator = TreeAggregator(with_subset_flags(rows, subsets, label="0"))

    def compute_counts_and_sums(batch: pa.RecordBatch) -> Iterable:
        # NumPy uses pairwise summation on contiguous columns, which keeps the means accurate to the last digits.
        blocks = [
            np.asfortranarray(features) for features, _ in split_batch_by_subset(batch)
        ]
        return [len(block) for block in blocks], [block.sum(axis=0) for block in blocks]

    counts, sums = aggregator.total(compute_counts_and_sums)
    if not counts.all():
        raise ValueError("there are no rows to fit on")
    means = sums / counts[:, None]

    def compute_scatter_matrices(batch: pa.RecordBatch) -> list[np.ndarray]:
        centred = (
            features - mean
            for (features, _), mean in zip(split_batch_by_subset(batch), means)
        )
        return [block.T @ block for block in centred]

    def factorise_covariance(subset: int, cov_matrix: np.ndarray) -> Covariance:
        # Do not mistake rounding error in a constant feature's mean for variance.
        has_variance = np.diag(cov_matrix) > (1e-13 * means[subset]) ** 2
        stddevs, eigenvalues, eigenvectors = _decompose_covariance(
            cov_matrix * np.outer(has_variance, has_variance)
        )
        root = np.diag(np.sqrt(eigenvalues))
        projection = eigenvectors / np.where(has_variance, stddevs, np.inf)[:, None]

        def compute_projected_scatter(batch: pa.RecordBatch) -> list[np.ndarray]:
            projected = (
                split_batch_by_subset(batch)[subset][0] - means[subset]
            ) @ projection
            return [projected.T @ projected]

        if eigenvalues[0] < _MIN_EIGENVALUE:
            projected_stddevs, eigenvalues, corrections = _decompose_covariance(
                aggregator.total(compute_projected_scatter)[0] / counts[subset]
            )
            root = np.sqrt(eigenvalues)[:, None] * corrections.T * projected_stddevs
        return Covariance(means[subset], root @ eigenvectors.T * stddevs)

    scatter_matrices = aggregator.total(compute_scatter_matrices)
    if not np.isfinite(scatter_matrices).all():
        raise OverflowError(
            "the squares of the features are too large; scale them first"
        )
    return [
        factorise_covariance(subset, scatter / counts[subset])
        for subset, scatter in enumerate(scatter_matrices)
    ]

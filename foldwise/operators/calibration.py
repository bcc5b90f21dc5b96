"""Probability calibration of model scores, fitted for any number of models at once.

Calibrators are fitted on a binary `label` and a `score` column, grouped by `group_cols`. `transform`
adds `calibrated` and `probability`; groups that could not be calibrated keep their raw scores.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.batches import to_numpy_vector
from foldwise.functions.numeric import clip, sigmoid
from foldwise.functions.vectors import normalize_to_proportions
from foldwise.operators.learners import Model, class_count
from foldwise.operators.lookups import lookup_join
from foldwise.operators.metrics import count_labels_by_score
from foldwise.operators.newton import (
    logistic_loss,
    loss_sums,
    minimise,
    minimise_block,
    with_intercept,
)
from foldwise.operators.passes import TreeAggregator
from foldwise.operators.validation import validation_fold_filters, union_all
from foldwise.runtime import (
    cached,
    checkpoint_to_shared_dir,
    map_concurrently,
    create_local_df,
    prepare_lookup_table,
)

# Groups with at most this many distinct scores are fitted in a single task; larger groups use distributed passes.
MAX_SCORES_PER_TASK = 100_000


def _key_schema(df: DataFrame, group_cols: Sequence[str]) -> str:
    return ", ".join(
        f"`{name}` {df.schema[name].dataType.simpleString()}" for name in group_cols
    )


def _build_platt_problem(scores, positives, negatives, group_stats: Sequence[float]):
    """Build the design matrix, smoothed targets and sample weights for Platt scaling.

    `group_stats` holds the group's positive count, negative count, minimum score and maximum score.
    Scores are min-max scaled to [0, 1] so that a narrow range does not make the fit ill-conditioned.
    """
    total_positives, total_negatives, min_score, max_score = group_stats
    weights = positives + negatives
    targets = (
        positives * ((total_positives + 1) / (total_positives + 2))
        + negatives / (total_negatives + 2)
    ) / weights
    return (
        with_intercept((scores - min_score) / (max_score - min_score)),
        targets,
        weights,
    )


def fit_sigmoid_block(
    scores: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> tuple | None:
    """Fit `(origin, offset, slope)` on an in-memory block. Return None if a class is missing or scores are constant."""
    if not positives.any() or not negatives.any() or scores.min() == scores.max():
        return None
    group_stats = positives.sum(), negatives.sum(), scores.min(), scores.max()
    offset, slope = minimise_block(
        *_build_platt_problem(scores, positives, negatives, group_stats),
        logistic_loss,
        np.zeros(2),
    )
    return scores.min(), offset, slope / (scores.max() - scores.min())


def _fit_large_sigmoids(
    counts_df: DataFrame, group_cols: Sequence[str], groups: list
) -> list[tuple]:
    """Fit groups too large for one task in shared distributed passes, returning each group's key and parameters."""
    keys = [group[: len(group_cols)] for group in groups]
    group_stats = [tuple(group.totals) for group in groups]
    group_ids_df = create_local_df(
        counts_df.sparkSession,
        [(*key, i) for i, key in enumerate(keys)],
        f"{_key_schema(counts_df, group_cols)}, number int",
    )
    indexed_df = counts_df.join(
        prepare_lookup_table(group_ids_df, len(keys)), list(group_cols)
    )

    def compute_loss_sums(
        params_by_group: dict[int, np.ndarray], batch: pa.RecordBatch
    ) -> Iterator[np.ndarray]:
        group_ids, *columns = map(to_numpy_vector, batch.columns)
        for group_id, params in params_by_group.items():
            problem = _build_platt_problem(
                *(values[group_ids == group_id] for values in columns),
                group_stats[group_id],
            )
            yield loss_sums(*problem, logistic_loss, params)

    with cached(
        indexed_df.select("number", "score", "positives", "negatives")
    ) as cached_df:
        aggregator = TreeAggregator(cached_df)
        zero_penalties = [np.zeros(2)] * len(groups)
        solutions = minimise(
            lambda params_by_group: aggregator.total(
                partial(compute_loss_sums, params_by_group)
            ),
            zero_penalties,
            1e-11,
        )
    return [
        (*key, min_score, offset, slope / (max_score - min_score))
        for key, (offset, slope), (_, _, min_score, max_score) in zip(
            keys, solutions, group_stats
        )
    ]


@dataclass(frozen=True)
class SigmoidCalibration:
    """Platt scaling: the probability is the logistic function of `offset + slope * (score - origin)`."""

    parameters: DataFrame
    by: Sequence[str]

    @classmethod
    def fit(
        cls,
        scores_df: DataFrame,
        group_cols: Sequence[str],
        max_scores_per_task: int = MAX_SCORES_PER_TASK,
    ) -> "SigmoidCalibration":
        """Fit every group that has both classes and at least two distinct scores."""
        group_cols = list(group_cols)
        counts_df = checkpoint_to_shared_dir(
            count_labels_by_score(scores_df, group_cols)
        )
        schema = f"{_key_schema(counts_df, group_cols)}, origin double, offset double, slope double"
        stats_df = counts_df.groupBy(*group_cols).agg(
            F.expr(
                "struct(sum(positives) AS p, sum(negatives) AS n, min(score), max(score)) AS totals"
            ),
            F.expr("count(*) AS scores"),
        )
        large_groups = stats_df.where(F.col("scores") > max_scores_per_task).collect()
        fittable_groups = [
            group for group in large_groups if group.totals.p and group.totals.n
        ]
        small_groups_df = (
            counts_df.join(
                stats_df.where(F.col("scores") > max_scores_per_task),
                group_cols,
                "left_anti",
            )
            if large_groups
            else counts_df
        )

        def fit_group(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
            sorted_pdf = pdf.sort_values("score")
            params = fit_sigmoid_block(
                *(
                    sorted_pdf[name].to_numpy()
                    for name in ("score", "positives", "negatives")
                )
            )
            return pd.DataFrame(
                [(*key, *params)] if params else [],
                columns=[*group_cols, "origin", "offset", "slope"],
            )

        params_df = small_groups_df.groupBy(*group_cols).applyInPandas(
            fit_group, schema
        )
        if fittable_groups:
            large_group_params = _fit_large_sigmoids(
                counts_df, group_cols, fittable_groups
            )
            params_df = params_df.union(
                create_local_df(counts_df.sparkSession, large_group_params, schema)
            )
        return cls(prepare_lookup_table(params_df), group_cols)

    def transform(
        self, scores_df: DataFrame, output_col: str = "probability"
    ) -> DataFrame:
        """Add the `calibrated` flag and the calibrated probability."""
        joined_df = scores_df.join(self.parameters, list(self.by), "left")
        probability = sigmoid(F.expr("offset + slope * (score - origin)"))
        columns = {
            "calibrated": F.col("slope").isNotNull(),
            output_col: F.coalesce(probability, "score"),
        }
        return joined_df.withColumns(columns).drop("origin", "offset", "slope")


def fit_global_sigmoid(scores_df: DataFrame) -> Column:
    """Fit Platt scaling on all scores as one group and return a column expression for the calibrated `score`."""
    params = SigmoidCalibration.fit(
        scores_df.withColumn("model", F.lit(0)), ["model"]
    ).parameters.first()
    return (
        sigmoid(params.offset + params.slope * (F.col("score") - params.origin))
        if params
        else F.col("score")
    )


def _pool_adjacent_violators(
    pools: pd.DataFrame, group_cols: list[str]
) -> pd.DataFrame:
    """Merge adjacent pools until positive rates increase within each group. Input must be sorted by group and score."""
    group_ids = pools.groupby(group_cols, sort=False, dropna=False).ngroup().to_numpy()
    positives = pools["positives"].to_numpy()
    sizes = pools["size"].to_numpy()
    first_indices = np.arange(len(pools))
    while True:
        rates = positives / sizes
        starts = np.flatnonzero(
            np.r_[
                True,
                (rates[1:] > rates[:-1]) | (np.diff(group_ids[first_indices]) != 0),
            ]
        )
        if len(starts) == len(first_indices):
            break
        first_indices = first_indices[starts]
        positives = np.add.reduceat(positives, starts)
        sizes = np.add.reduceat(sizes, starts)
    upper_bounds = pools["high"].to_numpy()[np.r_[first_indices[1:], len(pools)] - 1]
    return pools.iloc[first_indices].assign(
        high=upper_bounds, positives=positives, size=sizes
    )


@dataclass(frozen=True)
class IsotonicCalibration:
    """Isotonic regression, interpolated linearly between the fitted scores and constant outside their range.

    `maps` has one row per group with its ascending `knots` and their `heights`. `size` is the total knot count
    and `longest` is the maximum per group. Segments are found by binary search, regardless of knot spacing.
    """

    maps: DataFrame
    by: Sequence[str]
    size: int
    longest: int

    @classmethod
    def fit(
        cls, scores_df: DataFrame, group_cols: Sequence[str]
    ) -> "IsotonicCalibration":
        """Pool adjacent violators within each range partition, then again over each group's few remaining pools.

        The order in which violators are pooled does not change the result, so this is exact.
        """
        group_cols = list(group_cols)
        pools_df = count_labels_by_score(scores_df, group_cols).selectExpr(
            *group_cols,
            "score AS low",
            "score AS high",
            "positives",
            "positives + negatives AS size",
        )

        def pool_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            pooled_batches = [
                _pool_adjacent_violators(batch, group_cols)
                for batch in batches
                if len(batch)
            ]
            if pooled_batches:
                yield _pool_adjacent_violators(pd.concat(pooled_batches), group_cols)

        def merge_pools(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
            pooled_pdf = _pool_adjacent_violators(pdf.sort_values("low"), group_cols)
            knots, first_indices = np.unique(
                pooled_pdf[["low", "high"]].to_numpy().ravel(), return_index=True
            )
            rates = (pooled_pdf["positives"] / pooled_pdf["size"]).to_numpy()[
                first_indices // 2
            ]
            return pd.DataFrame(
                [(*key, knots, rates)], columns=[*group_cols, "knots", "heights"]
            )

        partitioned_df = pools_df.repartitionByRange(
            *group_cols, "low"
        ).sortWithinPartitions(*group_cols, "low")
        schema = f"{_key_schema(pools_df, group_cols)}, knots array<double>, heights array<double>"
        knots_df = checkpoint_to_shared_dir(
            partitioned_df.mapInPandas(pool_partition, pools_df.schema)
            .groupBy(*group_cols)
            .applyInPandas(merge_pools, schema)
        )
        total_knots, max_knots = knots_df.agg(
            F.sum(F.size("knots")), F.max(F.size("knots"))
        ).first()
        return cls(knots_df, group_cols, total_knots or 0, max_knots or 0)

    def transform(
        self, scores_df: DataFrame, output_col: str = "probability"
    ) -> DataFrame:
        """Add the `calibrated` flag and the calibrated probability."""
        joined_df = lookup_join(
            scores_df, self.maps, self.by, F.struct(*scores_df.columns), self.size
        )
        indexed_df = joined_df.withColumn("_at", F.lit(0))
        for bit in reversed(range(self.longest.bit_length())):
            indexed_df = indexed_df.withColumn(
                "_at",
                F.expr(f"if(get(knots, _at + {2**bit}) <= score, _at + {2**bit}, _at)"),
            )
        fraction_sql = (
            "greatest(score - knots[_at], 0D) / (get(knots, _at + 1) - knots[_at])"
        )
        interpolated = F.expr(
            f"heights[_at] + coalesce((get(heights, _at + 1) - heights[_at]) * ({fraction_sql}), 0D)"
        )
        columns = {
            "calibrated": F.col("knots").isNotNull(),
            output_col: F.coalesce(clip(interpolated, 0.0, 1.0), "score"),
        }
        return indexed_df.withColumns(columns).drop("knots", "heights", "_at")


CALIBRATION_METHODS = {"sigmoid": SigmoidCalibration, "isotonic": IsotonicCalibration}


def calibrate_across_folds(
    folds_df: DataFrame,
    models: Sequence[Model],
    df: DataFrame,
    methods: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Predict calibrated class probabilities for `df` using cross-validation instead of a separate calibration set.

    `models[f]` must have been trained with fold f of `folds_df` held out. Its scores are calibrated
    one-vs-rest on that fold, then normalised and averaged across folds. Returns `id`, the `keep`
    columns and one probability array per method. For binary problems, only class 1 is calibrated.
    """
    num_classes = class_count(folds_df)

    def score_by_class(fold: int, input_df: DataFrame, *columns: str) -> DataFrame:
        scored_df = models[fold].transform(input_df, "result")
        explode_sql = (
            "posexplode(result)" if num_classes > 2 else "stack(1, 1, result[1])"
        )
        return scored_df.selectExpr(
            *columns, f"{fold} AS fold", f"{explode_sql} AS (class, score)"
        )

    fold_filters = validation_fold_filters(len(models))
    out_of_fold_df = union_all(
        score_by_class(fold, folds_df.where(fold_filter), "label")
        for fold, fold_filter in enumerate(fold_filters)
    )
    out_of_fold_df = checkpoint_to_shared_dir(
        out_of_fold_df.withColumn("label", F.expr("int(label = class)"))
    )
    calibrators = map_concurrently(
        df.sparkSession,
        lambda method: CALIBRATION_METHODS[method].fit(
            out_of_fold_df, ["fold", "class"]
        ),
        methods,
    )
    scores_df = union_all(
        score_by_class(fold, df, "id", *keep) for fold in range(len(models))
    )
    for method, calibrator in zip(methods, calibrators):
        # Clip because groups that could not be calibrated keep their raw margins, which are unbounded.
        scores_df = calibrator.transform(scores_df, method).withColumn(
            method, clip(method, 0.0, 1.0)
        )

    def get_fold_probabilities(method: str, fold: int) -> Column:
        probabilities = F.col(f"_listed.{method}")
        if num_classes == 2:
            return F.array(1 - probabilities[fold], probabilities[fold])
        return normalize_to_proportions(
            F.slice(probabilities, fold * num_classes + 1, num_classes)
        )

    def average_probabilities(method: str) -> Column:
        fold_probabilities = (
            get_fold_probabilities(method, fold) for fold in range(len(models))
        )
        totals = reduce(
            lambda left, right: F.zip_with(left, right, lambda x, y: x + y),
            fold_probabilities,
        )
        return F.transform(totals, lambda total: total / len(models)).alias(method)

    sorted_scores = F.sort_array(
        F.collect_list(F.struct("fold", "class", *methods))
    ).alias("_listed")
    return (
        scores_df.groupBy("id", *keep)
        .agg(sorted_scores)
        .select("id", *keep, *map(average_probabilities, methods))
    )

"""Evaluation metrics, grouped by the `by` columns so that one job evaluates all models, folds or candidates.

Score tables have a `label` and a `score`, where higher scores favour the positive label. `positive_label`
defaults to 1 and may be a string, a number or a column; every other label is negative.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.losses import log_loss, log_loss_sum
from foldwise.functions.numeric import clip, nested_literal, ratio_or_zero
from foldwise.operators.ranking import (
    with_range_partition,
    exclusive_running_sum,
    with_running_totals,
)

Label = int | str | Column


def count_labels_by_score(
    scores: DataFrame, by: Sequence[str], positive_label: Label = 1
) -> DataFrame:
    """Count `positives` and `negatives` per group and distinct score."""
    is_positive = F.col("label") == positive_label
    return scores.groupBy(*by, "score").agg(
        F.count_if(is_positive).alias("positives"),
        F.count_if(~is_positive).alias("negatives"),
    )


def _concordant_pairs() -> Column:
    """Count concordant (positive, negative) pairs by aggregating over distinct scores. Ties count as half."""
    return F.expr("sum(positives * (negatives_below + negatives / 2D))")


def _auc_from_pairs(concordant_pairs: Column) -> Column:
    return clip(
        F.try_divide(
            concordant_pairs, F.expr("double(sum(positives)) * sum(negatives)")
        ),
        0.0,
        1.0,
    )


def binary_classification_metrics(
    scores: DataFrame, by: Sequence[str], positive_label: Label = 1
) -> DataFrame:
    """Compute `n_rows`, `n_positive`, `log_loss`, `brier`, `accuracy` and the exact `auc` per group.

    Scores are range-partitioned so that a large group is not processed by a single task. Concordant pairs
    are counted within each partition, then its positives are paired with all negatives in lower partitions.
    """
    counts_df = with_range_partition(
        count_labels_by_score(scores, by, positive_label), [*by, "score"]
    )
    partition_stats_df = (
        counts_df.withColumn(
            "negatives_below",
            exclusive_running_sum("negatives", ["_part", *by], "score"),
        )
        .groupBy("_part", *by)
        .agg(
            F.expr("sum(positives) AS positives"),
            F.expr("sum(negatives) AS negatives"),
            F.sum(log_loss_sum(F.col("positives"), F.col("negatives"), "score")).alias(
                "loss"
            ),
            F.expr(
                "sum(positives * (1 - score) * (1 - score) + negatives * score * score) AS squares"
            ),
            F.expr("sum(if(score > 0.5D, positives, negatives)) AS hits"),
            _concordant_pairs().alias("pairs"),
        )
    )
    return (
        partition_stats_df.withColumn(
            "negatives_below", exclusive_running_sum("negatives", by, "_part")
        )
        .groupBy(*by)
        .agg(
            F.expr("sum(positives + negatives) AS n_rows"),
            F.expr("sum(positives) AS n_positive"),
            F.expr("sum(loss) / sum(positives + negatives) AS log_loss"),
            F.expr("sum(squares) / sum(positives + negatives) AS brier"),
            F.expr("sum(hits) / sum(positives + negatives) AS accuracy"),
            _auc_from_pairs(
                F.expr("sum(pairs + double(positives) * negatives_below)")
            ).alias("auc"),
        )
    )


def roc_curve(
    scores: DataFrame, by: Sequence[str], positive_label: Label = 1
) -> DataFrame:
    """Return one ROC point per group and distinct score. Scores at or above the threshold are predicted positive."""
    true_positives = F.expr("positives_total - positives_below")
    false_positives = F.expr("negatives_total - negatives_below")
    counts_df = count_labels_by_score(scores, by, positive_label)
    return with_running_totals(
        counts_df, "score", by, ["positives", "negatives"]
    ).select(
        *by,
        F.col("score").alias("threshold"),
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        F.try_divide(true_positives, "positives_total").alias("tpr"),
        F.try_divide(false_positives, "negatives_total").alias("fpr"),
    )


def approximate_auc(
    scores: DataFrame, by: Sequence[str], n_quantiles: int = 500
) -> DataFrame:
    """Compute `n_positive`, `n_negative` and `approx_auc` per group, within 1.5/n_quantiles of the exact AUC.

    A mergeable sketch approximates each class's scores by `n_quantiles` evenly spaced quantiles.
    The error is a rank error, so it does not depend on the score distribution.
    """
    probabilities = nested_literal(
        [(index + 0.5) / n_quantiles for index in range(n_quantiles)], "array<double>"
    )
    sketches_df = scores.groupBy(*by, "label").agg(
        F.count("*").alias("n"),
        F.percentile_approx("score", probabilities, 20 * n_quantiles).alias(
            "quantiles"
        ),
    )
    quantiles_df = sketches_df.select(
        *by, "label", "n", F.explode("quantiles").alias("score")
    )
    counts_df = quantiles_df.groupBy(*by, "score").agg(
        F.expr("sum(if(label = 1, n, 0))").alias("positives"),
        F.expr("sum(if(label = 0, n, 0))").alias("negatives"),
    )
    return (
        counts_df.withColumn(
            "negatives_below", exclusive_running_sum("negatives", by, "score")
        )
        .groupBy(*by)
        .agg(
            F.expr(f"sum(positives) div {n_quantiles}").alias("n_positive"),
            F.expr(f"sum(negatives) div {n_quantiles}").alias("n_negative"),
            _auc_from_pairs(_concordant_pairs()).alias("approx_auc"),
        )
    )


def classification_report(
    df: DataFrame,
    class_names: Mapping[int, str],
    by: Sequence[str] = (),
    extra_aggs: Mapping[str, Column] | None = None,
    include_counts: bool = False,
) -> DataFrame:
    """Compute precision, recall, F1 and support of `prediction` against `label`, per class and in total.

    `class_names` maps labels to their names. The 'total' row is the support-weighted average, and 0/0
    is treated as 0. `extra_aggs` are computed in the same pass and repeated on every row of a group.
    `include_counts` adds each class's number of predictions (`n_predicted`) and true positives (`n_right`).
    """
    extra_aggs = extra_aggs or {}
    report_rows = []
    for value, name in class_names.items():
        is_actual = F.col("label") == value
        is_predicted = F.col("prediction") == value
        true_positives = F.count_if(is_actual & is_predicted)
        support = F.count_if(is_actual)
        n_predicted = F.count_if(is_predicted)
        report_rows.append(
            {
                "label": F.lit(name),
                "precision": ratio_or_zero(true_positives, n_predicted),
                "recall": ratio_or_zero(true_positives, support),
                "f1": ratio_or_zero(2 * true_positives, n_predicted + support),
                "support": support,
            }
            | (
                {"n_predicted": n_predicted, "n_right": true_positives}
                if include_counts
                else {}
            )
        )
    totals = {
        name: sum(row[name] for row in report_rows) for name in list(report_rows[0])[4:]
    }
    weighted_means = {
        metric: ratio_or_zero(
            sum(row[metric] * row["support"] for row in report_rows), totals["support"]
        )
        for metric in ("precision", "recall", "f1")
    }
    report_rows.append({"label": F.lit("total"), **weighted_means, **totals})
    report_array = F.array(
        *(
            F.struct(*(value.alias(name) for name, value in row.items()))
            for row in report_rows
        )
    )
    aggregated_df = df.groupBy(*by).agg(
        report_array.alias("lines"),
        *(value.alias(name) for name, value in extra_aggs.items()),
    )
    return aggregated_df.select(*by, F.inline("lines"), *extra_aggs)


def constant_baselines(df: DataFrame, class_names: Mapping[int, str]) -> DataFrame:
    """Return the classification report and `log_loss` for the all-positive and all-negative baselines."""
    predictions_df = df.selectExpr(
        "label",
        "stack(2, 'all_positive', 1, 'all_negative', 0) AS (baseline, prediction)",
    )
    loss = log_loss("label", F.col("prediction").cast("double"))
    return classification_report(
        predictions_df, class_names, ["baseline"], {"log_loss": loss}
    )


def best_index(scores: Sequence[float | None], lowest: bool = False) -> int | None:
    """Return the index of the best candidate score, ignoring None. Ties resolve to the lowest index."""
    valid_indexes = [index for index, score in enumerate(scores) if score is not None]
    return (min if lowest else max)(valid_indexes, key=scores.__getitem__, default=None)

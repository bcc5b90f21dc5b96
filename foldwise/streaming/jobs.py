"""Streaming versions of the batch aggregation, voting and model fitting jobs.

No watermarks are used, so late data is never dropped. Each job upserts into a table in its `output`
directory and returns that table. Rerunning with the same directory processes only new files.
Set `every` to a trigger interval, such as '1 minute', to keep the job running instead.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldwise.functions.losses import log_loss_sum
from foldwise.functions.numeric import all_finite, nested_literal, predicted_label
from foldwise.operators.bayes import VARIANCE_SMOOTHING
from foldwise.operators.learners import to_labelled_features, feature_columns
from foldwise.operators.moments import explode_finite_values
from foldwise.operators.profiling import unpivot_ids
from foldwise.operators.regions import label_mean_sides, with_nodule_totals
from foldwise.plans.members.inputs import valid
from foldwise.plans.questions.pairs import QUESTION_ID_COLUMNS
from foldwise.runtime import has_few_small_files, choose_partition_count
from foldwise.sources.sinks import JobOutput
from foldwise.sources.tables import Source, read_table, stream_table
from foldwise.sources.tensors import sound_slices
from foldwise.streaming.labels import LabelBuckets
from foldwise.streaming.upserts import (
    UpsertTable,
    upsert_aggregates,
    upsert_running_sums,
)


def _deduplicate_stream(stream_df: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate a stream by `keys`. Rows with the same key are assumed to be identical.

    Stateful deduplication shuffles every row by key. Each Arrow batch is deduplicated before the
    shuffle so that a heavily duplicated row cannot overload a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "place", pa.array(range(len(batch)), pa.int64())
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("place", "min")]
            )
            yield batch.take(first_indices["place_min"].combine_chunks())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        keys
    )


def _stream_deduplicated_scores(spark: SparkSession, source: Source) -> DataFrame:
    return _deduplicate_stream(
        valid(stream_table(spark, source, "member_scores")), ["row_id", "model_name"]
    )


def stream_question_frequency(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each question's occurrence and duplicate counts from labelled pairs."""
    occurrences_df = unpivot_ids(
        stream_table(spark, source, "question_pairs"),
        QUESTION_ID_COLUMNS,
        "qid",
        "is_duplicate",
    )
    counts_df = (
        occurrences_df.filter("qid IS NOT NULL")
        .groupBy("qid")
        .agg(
            F.expr("count(*) AS occurrences"),
            F.expr("count_if(is_duplicate = 1) AS n_duplicate"),
        )
        .withColumn("repeated", F.col("occurrences") > 1)
    )
    return upsert_aggregates(
        counts_df, ["qid"], JobOutput(spark, output), "question_frequency", every
    )


def stream_soft_vote(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each row's mean probability as model scores arrive."""
    scores_by_row = _stream_deduplicated_scores(spark, source).groupBy("row_id")
    votes_df = scores_by_row.agg(
        F.expr("int(count(*)) AS n_members"), F.expr("avg(score) AS probability")
    )
    return upsert_aggregates(
        votes_df, ["row_id"], JobOutput(spark, output), "soft_votes", every
    )


def stream_daily_log_loss(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    every: str | None = None,
    bucket_labels: int = 1_000_000,
) -> DataFrame:
    """Track daily log loss and accuracy per model. Late scores are attributed to their event date.

    Labels are written once, with about `bucket_labels` per bucket, and each micro-batch reads only the
    buckets it needs. The table stores daily sums; the returned DataFrame contains the means.
    """
    job_output = JobOutput(spark, output)
    keys = ["model_name", "score_date"]
    label_buckets = LabelBuckets.store(source, job_output, bucket_labels)

    def aggregate_batch(scores_df: DataFrame) -> DataFrame:
        labelled_df = label_buckets.attach(scores_df).withColumn(
            "score_date", F.col("scored_at").cast("date")
        )
        label = F.col("label")
        return labelled_df.groupBy(*keys).agg(
            F.count("*").alias("n_rows"),
            F.sum(log_loss_sum(label, 1 - label, "score")).alias("summed_loss"),
            F.count_if(label == predicted_label("score")).alias("n_right"),
        )

    schema = StructType.fromDDL(
        "model_name string, score_date date, n_rows bigint, summed_loss double, n_right bigint"
    )
    table = UpsertTable(job_output.folder / "daily_log_loss", keys, schema)
    sums_df = upsert_running_sums(
        _stream_deduplicated_scores(spark, source), aggregate_batch, table, every
    )
    return sums_df.selectExpr(
        *keys,
        "n_rows",
        "summed_loss / n_rows AS log_loss",
        "n_right / n_rows AS accuracy",
    )


def stream_chunk_members(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    chunk_ids: int = 1000,
    every: str | None = None,
) -> DataFrame:
    """Incrementally fit an ensemble with one Gaussian naive Bayes member per range of `chunk_ids` row IDs.

    Each member is represented by mergeable moments, so late rows update it without reprocessing
    earlier data. The table stores the moments per chunk and feature. Variance smoothing depends on
    all features in a chunk, so it is applied only in the returned DataFrame.
    """
    stream_df = stream_table(spark, source, "training_rows")
    feature_cols = feature_columns(stream_df, "row_id", "target")
    labelled_df = to_labelled_features(
        stream_df.filter(all_finite(feature_cols) & F.col("target").isin(0, 1)),
        "row_id",
        feature_cols,
        "target",
    )
    chunked_df = labelled_df.withColumn(
        "chunk_id", F.expr(f"(id - pmod(id, {chunk_ids})) div {chunk_ids}")
    )

    def class_moments_sql(target: int) -> str:
        value_sql = f"if(label = {target}, value, NULL)"
        return f"struct({target} AS target, count({value_sql}) AS n_rows, avg({value_sql}) AS mean, var_pop({value_sql}) AS variance)"

    moments_df = (
        explode_finite_values(chunked_df, "chunk_id", "label")
        .groupBy("chunk_id", "feature")
        .agg(
            F.expr("count(*) AS chunk_rows"),
            F.expr("var_pop(value) AS chunk_variance"),
            F.expr(f"array({class_moments_sql(0)}, {class_moments_sql(1)}) AS classes"),
        )
        .withColumn(
            "feature", nested_literal(feature_cols, "array<string>")[F.col("feature")]
        )
    )
    stored_df = upsert_aggregates(
        moments_df,
        ["chunk_id", "feature"],
        JobOutput(spark, output),
        "chunk_members",
        every,
    )
    smoothing = VARIANCE_SMOOTHING * F.max("chunk_variance").over(
        Window.partitionBy("chunk_id")
    )
    class_stats_df = (
        stored_df.withColumn("smoothing", smoothing)
        .selectExpr("*", "inline(classes)")
        .filter("n_rows > 0")
    )
    return class_stats_df.selectExpr(
        "chunk_id",
        "target",
        "feature",
        "n_rows",
        "n_rows / chunk_rows AS prior",
        "mean",
        "variance + smoothing AS variance",
    )


def stream_patient_regions(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each stack's nodule totals. Slices are reduced to a few sums before shuffling by key."""
    maps_df = stream_table(spark, source, "patient_maps")
    if has_few_small_files(read_table(spark, source, "patient_maps")):
        maps_df = maps_df.repartition(choose_partition_count(spark))
    labelled_df = label_mean_sides(sound_slices(maps_df), ["above"])
    slices_df = _deduplicate_stream(
        with_nodule_totals(labelled_df, "above"), ["path", "slice_no"]
    )
    totals_df = slices_df.groupBy("path").agg(
        F.expr("count(*) AS n_slices"),
        F.expr("sum(nodes) AS num_nodes"),
        F.expr("sum(area) AS total_area"),
        F.expr("max(max_area) AS max_area"),
        F.expr("try_divide(sum(row_sum), sum(area)) AS weighted_x"),
        F.expr("try_divide(sum(col_sum), sum(area)) AS weighted_y"),
        F.expr("sum(nodes) / count(*) AS nodes_per_slice"),
    )
    return upsert_aggregates(
        totals_df, ["path"], JobOutput(spark, output), "patient_regions", every
    )

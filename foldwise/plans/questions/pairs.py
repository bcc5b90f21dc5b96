"""Jobs that profile labelled question pairs. Each non-null id in either question column counts as one occurrence."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.losses import prior_log_loss
from foldwise.operators.profiling import (
    approximate_distinct,
    integer_histogram,
    preview,
    unpivot_ids,
)
from foldwise.runtime import checkpoint_to_shared_dir, run_concurrently
from foldwise.sources.sinks import JobOutput, format_table
from foldwise.sources.tables import Source, read_table

QUESTION_ID_COLUMNS = ("qid1", "qid2")


def _valid_label() -> Column:
    """Return `is_duplicate` if it is 0 or 1, otherwise null."""
    return F.expr("if(is_duplicate IN (0, 1), is_duplicate, NULL)")


def pair_profile(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Compute the pair count, duplicate rate, prior log loss and repeated question count in one scan.

    Also writes the first five pairs to the `first_pairs` report.
    """
    pairs_df = read_table(spark, source, "question_pairs")
    JobOutput(spark, output).report(
        "first_pairs", format_table(preview(pairs_df, "pair_id"))
    )
    # Count each pair under its first id, even if null, so one groupBy yields both pair and question counts.
    label = F.when(F.col("side") == 0, _valid_label())
    question_stats_df = (
        unpivot_ids(pairs_df, QUESTION_ID_COLUMNS, "qid", "is_duplicate")
        .groupBy("qid")
        .agg(
            F.expr("count(qid) AS occurrences"),
            F.expr("count_if(side = 0) AS pairs"),
            F.count(label).alias("labelled"),
            F.sum(label).alias("duplicates"),
        )
    )
    return question_stats_df.agg(
        F.expr("coalesce(sum(pairs), 0) AS n_pairs"),
        F.expr("coalesce(sum(labelled), 0) AS n_labelled"),
        F.expr(
            "bround(try_divide(100 * sum(duplicates), sum(labelled)), 2) AS duplicate_pct"
        ),
        F.expr("count(qid) AS n_questions"),
        F.expr("count_if(occurrences > 1) AS n_repeated"),
        prior_log_loss(F.expr("try_divide(sum(duplicates), sum(labelled))")).alias(
            "prior_log_loss"
        ),
    )


def pair_prior_submission(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Predict the training duplicate rate for every test pair and write this baseline to the `submission` CSV."""
    (duplicate_rate,) = (
        read_table(spark, source, "question_pairs").agg(F.avg(_valid_label())).first()
    )
    test_ids_df = checkpoint_to_shared_dir(
        read_table(spark, source, "question_tests").select("test_id").distinct()
    )
    baseline_df = test_ids_df.withColumn(
        "is_duplicate", F.lit(duplicate_rate).cast("double")
    )
    job_output = JobOutput(spark, output)
    _, first_rows = run_concurrently(
        spark,
        lambda: job_output.csv("submission", baseline_df),
        lambda: preview(baseline_df, "test_id"),
    )
    job_output.report("first_rows", format_table(first_rows))
    return baseline_df


def question_frequency(spark: SparkSession, source: Source) -> DataFrame:
    """Count each question's occurrences as `qid1`, as `qid2` and in total."""
    occurrences_df = unpivot_ids(
        read_table(spark, source, "question_pairs"), QUESTION_ID_COLUMNS, "qid"
    ).filter("qid IS NOT NULL")
    return occurrences_df.groupBy("qid").agg(
        F.expr("count_if(side = 0) AS n_first"),
        F.expr("count_if(side = 1) AS n_second"),
        F.expr("count(*) AS occurrences"),
    )


def question_frequency_histogram(
    spark: SparkSession, source: Source, *, bins: int = 50
) -> DataFrame:
    """Compute a histogram of question occurrence counts."""
    histogram_df = integer_histogram(
        question_frequency(spark, source), "occurrences", bins
    )
    return histogram_df.withColumnRenamed("n", "n_questions")


def question_counts_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct question counts per id column and overall, using sketches to avoid shuffling the ids."""
    estimates_df = approximate_distinct(
        read_table(spark, source, "question_pairs"), QUESTION_ID_COLUMNS, "both"
    )
    return estimates_df.toDF("side", "n_occurrences", "approx_questions")

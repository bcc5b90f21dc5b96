"""Readers for the ensemble members' scores on the training rows, and for the labels of those rows."""

from pyspark.sql import DataFrame, SparkSession

from foldwise.sources.tables import Source, read_table

MODEL_KEY = ["model_name"]


def valid(scores_df: DataFrame) -> DataFrame:
    """Keep rows whose `probability` is in [0, 1] and rename that column to `score`."""
    return scores_df.filter("probability BETWEEN 0 AND 1").withColumnRenamed(
        "probability", "score"
    )


def read_valid_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Read each model's valid `score` for each row, dropping duplicate records."""
    return (
        valid(read_table(spark, source, "member_scores"))
        .select("row_id", "model_name", "score")
        .distinct()
    )


def read_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Read the `label` of each training row whose target is 0 or 1."""
    return (
        read_table(spark, source, "training_rows")
        .filter("target IN (0, 1)")
        .selectExpr("row_id", "target AS label")
    )


def read_labelled_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Read the valid scores and inner-join them to their labels."""
    return read_valid_scores(spark, source).join(read_labels(spark, source), "row_id")

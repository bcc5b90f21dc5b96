"""Readers that deduplicate the demand log, and its date-based train/holdout split."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.numeric import all_finite, days_since_origin
from foldwise.sources.tables import Source, read_table

CONTINUOUS_COLUMNS = ("temperature", "humidity", "wind")
CATEGORICAL_COLUMNS = ("weather", "district")
# Rows observed before this date form the training set; later rows form the holdout set.
CUTOFF_DATE = "2020-06-01"
# The time feature is measured in days since this date.
EPOCH_DATE = "2018-01-01"


def read_observations(spark: SparkSession, source: Source, *columns: str) -> DataFrame:
    """Read deduplicated observations with `obs_id`, `observed_at` and the given columns."""
    return (
        read_table(spark, source, "demand_log")
        .select("obs_id", "observed_at", *columns)
        .distinct()
    )


def read_valid_observations(
    spark: SparkSession, source: Source, *columns: str
) -> DataFrame:
    """Read observations that have a non-null timestamp, finite continuous columns and finite demand."""
    observations_df = read_observations(
        spark, source, *CONTINUOUS_COLUMNS, "demand", *columns
    )
    return observations_df.filter(
        F.col("observed_at").isNotNull() & all_finite([*CONTINUOUS_COLUMNS, "demand"])
    )


def is_observed_before(cutoff: str) -> Column:
    """Return whether `observed_at` is before `cutoff`, or null if the timestamp is null."""
    return F.col("observed_at") < F.lit(cutoff).cast("timestamp_ntz")


def elapsed_days() -> Column:
    """Return `observed_at` as days since `EPOCH_DATE`."""
    return days_since_origin(EPOCH_DATE, "observed_at")

"""Jobs that ingest raw files into validated tables. Invalid records are quarantined instead of failing the job."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.numeric import all_finite, quote_identifier
from foldwise.functions.strings import number_in_path
from foldwise.operators.learners import feature_columns
from foldwise.runtime import run_concurrently
from foldwise.sources.sinks import JobOutput
from foldwise.sources.tables import MALFORMED_COLUMN, Source, read_raw_table
from foldwise.sources.tensors import read_stack_folder
from foldwise.sources.volumes import GEOMETRY_COLUMNS, read_scan_folder


class IngestResult(NamedTuple):
    """Output of an ingestion job: valid rows, and quarantined rows with the rejection reason in `status`."""

    clean: DataFrame
    quarantine: DataFrame


class IngestedScans(NamedTuple):
    """Output of scan ingestion: the geometry and slices of valid scans, and quarantined scans with their `status`."""

    volumes: DataFrame
    slices: DataFrame
    quarantine: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "IngestedScans":
        """Read the tables from the output directory of a previous `ingest_volumes` run."""
        return cls(
            *(
                spark.read.parquet(f"{folder}/{name}")
                for name in ("volumes", "slices", "quarantined_scans")
            )
        )


def row_status(features: Sequence[str], target: str | None = None) -> Column:
    """Return the first matching status: 'bad_target' (not 0 or 1), 'missing_feature', 'non_finite_feature' or 'ok'."""
    is_bad_target = F.expr(
        f"({quote_identifier(target)} IN (0, 1)) IS NOT TRUE" if target else "false"
    )
    has_null_feature = F.expr(
        " OR ".join(f"{quote_identifier(name)} IS NULL" for name in features)
    )
    status = F.when(is_bad_target, "bad_target").when(
        has_null_feature, "missing_feature"
    )
    return status.when(all_finite(features), "ok").otherwise("non_finite_feature")


def line_status(key: str, features: Sequence[str], target: str | None = None) -> Column:
    """Return the status of a raw line. `row_status` errors take precedence over 'malformed' and 'missing_key'."""
    value_error = F.nullif(row_status(features, target), F.lit("ok"))
    format_error = F.when(F.isnotnull(MALFORMED_COLUMN), "malformed").when(
        F.isnull(key), "missing_key"
    )
    return F.coalesce(value_error, format_error, F.lit("ok"))


def ingest_training_csv(
    spark: SparkSession, source: Source, output: str | None = None
) -> IngestResult:
    """Load labelled CSV files into a table of `row_id`, `features` and `label`, and quarantine invalid rows.

    The job fails if a header does not match the declared schema. Valid and invalid rows go to the
    `outcome=clean` and `outcome=quarantine` partitions of a single write, so the files are parsed once
    and each row lands in exactly one partition. The quarantine retains the raw text of malformed lines.
    """
    raw_df = read_raw_table(spark, source, "training_rows")
    feature_cols = feature_columns(raw_df, "row_id", "target", MALFORMED_COLUMN)
    validated_df = raw_df.select(
        "row_id",
        F.array(*map(quote_identifier, feature_cols)).alias("features"),
        F.col("target").alias("label"),
        line_status("row_id", feature_cols, "target").alias("status"),
        MALFORMED_COLUMN,
    )
    outcome_df = validated_df.withColumn(
        "outcome", F.expr("if(status = 'ok', 'clean', 'quarantine')")
    )
    stored_df = JobOutput(spark, output).table(
        "checked_training_rows", outcome_df, partition_by=["outcome"]
    )
    clean_df, quarantine_df = (
        stored_df.filter(F.col("outcome") == outcome).drop("outcome")
        for outcome in IngestResult._fields
    )
    return IngestResult(clean_df.drop("status", MALFORMED_COLUMN), quarantine_df)


def ingest_volumes(
    spark: SparkSession, folder: str, output: str | None = None
) -> IngestedScans:
    """Load a directory of MetaImage scans into volume and slice tables, and quarantine malformed scans."""
    volumes_df, slices_df = read_scan_folder(spark, folder)
    job_output = JobOutput(spark, output)
    return IngestedScans(
        *run_concurrently(
            spark,
            lambda: job_output.table(
                "volumes",
                volumes_df.filter("status = 'ok'").select("path", *GEOMETRY_COLUMNS),
            ),
            lambda: job_output.table("slices", slices_df),
            lambda: job_output.table(
                "quarantined_scans",
                volumes_df.filter("status != 'ok'").select("path", "status"),
            ),
        )
    )


def ingest_tensor_stacks(
    spark: SparkSession, folder: str, output: str | None = None, id_token: int = 3
) -> IngestResult:
    """Load a directory of per-patient `.npy` stacks into one slice table, and quarantine unreadable files.

    `patient_id` is parsed from the `_`-separated token at position `id_token` in the relative path.
    """
    stacks_df, slices_df = read_stack_folder(spark, folder)
    job_output = JobOutput(spark, output)
    return IngestResult(
        *run_concurrently(
            spark,
            lambda: job_output.table(
                "stack_slices",
                slices_df.withColumn("patient_id", number_in_path("path", id_token)),
            ),
            lambda: job_output.table(
                "quarantined_stacks",
                stacks_df.filter("status != 'ok'").select("path", "status"),
            ),
        )
    )

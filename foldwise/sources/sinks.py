"""Writers for job outputs: Parquet tables, CSV files and text reports."""

import json
import logging
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from foldwise.runtime import new_scratch_path, write_and_reload
from foldwise.sources.files import Location
from foldwise.sources.tables import CSV_DIALECT

log = logging.getLogger(__name__)


class JobOutput:
    """A job's output directory. Defaults to a new directory under `spark.checkpoint.dir`.

    Each result is written under its own name. A write overwrites only that result, so reruns
    are idempotent and the rest of the directory is left untouched.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = Location(spark, folder or new_scratch_path(spark))

    def path(self, name: str) -> str:
        """Return the path of a named result."""
        return f"{self.folder.path}/{name}"

    def table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and read it back."""
        return write_and_reload(df, self.path(name), partition_by)

    def stage(
        self,
        name: str,
        build: Callable[[], DataFrame],
        inputs: Sequence[Location],
        partition_by: Sequence[str] = (),
        **settings: float | str,
    ) -> DataFrame:
        """Reuse the table from a previous run if its input files and settings are unchanged; otherwise build it."""
        marker = self.folder / name / "_BUILT_FROM"
        fingerprint = json.dumps(
            [[location.signature() for location in inputs], settings], sort_keys=True
        )
        schema_json, _, stored_fingerprint = (
            marker.read_text() if marker.exists() else ""
        ).partition("\n")
        if stored_fingerprint == fingerprint:
            log.info("reusing stored stage %s", name)
            return self.spark.read.schema(
                StructType.fromJson(json.loads(schema_json))
            ).parquet(self.path(name))
        stored_df = self.table(name, build(), partition_by)
        marker.write_text(f"{stored_df.schema.json()}\n{fingerprint}")
        return stored_df

    def csv(self, name: str, df: DataFrame) -> None:
        """Write a directory of CSV files, each with a header and no index column."""
        df.write.options(**CSV_DIALECT).csv(self.path(name), mode="overwrite")

    def report(self, name: str, lines: Iterable[str]) -> None:
        """Log a short human-readable report and save it as `<name>.txt`."""
        text = "\n".join(lines)
        log.info("%s\n%s", name, text)
        (self.folder / f"{name}.txt").write_text(text + "\n")


def write_if_requested(df: DataFrame, output: str | None, name: str) -> DataFrame:
    """Write a large result as a table and read it back if `output` is set; otherwise return `df` unchanged."""
    return JobOutput(df.sparkSession, output).table(name, df) if output else df


def format_table(records: Sequence[Row]) -> list[str]:
    """Format a few collected rows as aligned text lines with a header."""
    if not records:
        return ["(no rows)"]
    cells = [list(records[0].asDict())]
    cells += [
        [f"{value:.4f}" if isinstance(value, float) else repr(value) for value in row]
        for row in records
    ]
    widths = [max(map(len, values)) for values in zip(*cells)]
    return [
        "  ".join(cell.ljust(width) for cell, width in zip(line, widths)).rstrip()
        for line in cells
    ]

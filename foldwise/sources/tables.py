"""Schemas and Parquet/CSV readers for job input tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from foldwise.functions.numeric import quote_identifier
from foldwise.operators.ranking import add_row_numbers
from foldwise.sources.files import Location

DEFAULT_FEATURES = tuple(f"feature{index}" for index in range(1, 13))

SCHEMAS = {
    "training_rows": "row_id bigint, {features}, target int",
    "scoring_rows": "t_id bigint, {features}",
    "member_scores": "row_id bigint, model_name string, probability double, scored_at timestamp_ntz",
    "class_points": "point_id bigint, x1 double, x2 double, label string",
    "demand_log": "obs_id bigint, observed_at timestamp_ntz, temperature double, humidity double, wind double, "
    "weather string, district string, tags array<string>, demand double",
    "question_pairs": "pair_id bigint, qid1 bigint, qid2 bigint, question1 string, question2 string, is_duplicate int",
    "question_tests": "test_id bigint, question1 string, question2 string",
    "lexicon": "word string",
    "documents": "doc_id bigint, text string",
    "scan_files": "path string, header string, voxels binary",
    "nodule_annotations": "nodule_id bigint, seriesuid string, coord_x double, coord_y double, coord_z double, "
    "diameter_mm double",
    "patient_maps": "path string, slice_no int, height int, width int, pixels array<float>",
    "patient_truth": "patient_id bigint, cancer int",
}

# Tables whose text fields may contain newlines. All other CSV files remain splittable.
MULTI_LINE_TABLES = {"question_pairs", "question_tests", "documents"}

# Corrupt record column: the raw CSV line if it has the wrong field count or a parse error, otherwise null.
MALFORMED_COLUMN = "malformed_line"

# RFC 4180 quoting, with whitespace preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class Inputs:
    """Input table configuration for a job.

    `folder` contains the tables as `<name>.parquet` or `<name>.csv`, each a file or a directory.
    `locations` overrides the paths of individual tables. `features` declares the feature columns of
    CSV files and streams; Parquet tables use their own schema.

    Batch jobs also accept raw CSV files: `headers` maps each declared column to its header name in
    the files, and tables in `unkeyed` have no key column, so row numbers are used as a surrogate key.
    """

    folder: str | None = None
    locations: Mapping[str, str] = field(default_factory=dict)
    features: tuple[str, ...] = DEFAULT_FEATURES
    headers: Mapping[str, str] = field(default_factory=dict)
    unkeyed: tuple[str, ...] = ()

    @classmethod
    def of(cls, source: "Source") -> "Inputs":
        """Convert a directory path to `Inputs`, or return an existing instance unchanged."""
        return source if isinstance(source, cls) else cls(folder=str(source))

    def schema(self, name: str) -> str:
        """Return the declared schema of a table as a DDL string."""
        return SCHEMAS[name].format(
            features=", ".join(
                f"{quote_identifier(feature)} double" for feature in self.features
            )
        )

    def locate(self, spark: SparkSession, name: str) -> tuple[Location, str]:
        """Return the location and file format of a table."""
        if name in self.locations:
            location = Location(spark, self.locations[name])
            is_csv = location.path.endswith((".csv", ".csv.gz")) or location.holds(
                "*.csv*"
            )
            return location, "csv" if is_csv else "parquet"
        for file_format in ("parquet", "csv") if self.folder else ():
            location = Location(spark, self.folder) / f"{name}.{file_format}"
            if location.exists():
                return location, file_format
        raise FileNotFoundError(
            f"found no table {name!r}: give its location, or a folder with {name}.parquet or .csv"
        )


Source = str | Inputs


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files whose header must match `schema`. If no schema is given, it is inferred.

    Unparseable fields are read as null. In files with CRLF line endings, a CRLF inside a field is read as LF.
    """
    reader = spark.read.options(
        **CSV_DIALECT, multiLine=multi_line, enforceSchema=False
    )
    return reader.csv(
        path,
        schema=schema,
        inferSchema=schema is None,
        columnNameOfCorruptRecord=MALFORMED_COLUMN,
    )


def _with_line_numbers(df: DataFrame, key: str) -> DataFrame:
    """Add zero-based row numbers as column `key`, ordered by file path and position within the file."""
    sort_cols = [
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    ]
    return add_row_numbers(
        df.withColumn("_place", F.struct(*sort_cols)), "_place", name=key
    )[0].select(key, *df.columns)


def _read_csv_table(
    spark: SparkSession, inputs: Inputs, name: str, path: str, malformed: bool = False
) -> DataFrame:
    table_schema = StructType.fromDDL(
        inputs.schema(name) + (f", {MALFORMED_COLUMN} string" if malformed else "")
    )
    csv_fields = (
        table_schema.fields[1:] if name in inputs.unkeyed else table_schema.fields
    )
    csv_schema = StructType(
        [
            StructField(inputs.headers.get(f.name, f.name), f.dataType)
            for f in csv_fields
        ]
    )
    df = read_csv(spark, path, csv_schema, name in MULTI_LINE_TABLES)
    return (
        _with_line_numbers(df, table_schema.names[0]) if name in inputs.unkeyed else df
    ).toDF(*table_schema.names)


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read an input table by name."""
    inputs = Inputs.of(source)
    location, file_format = inputs.locate(spark, name)
    if file_format == "csv":
        return _read_csv_table(spark, inputs, name, location.path)
    if "{features}" in SCHEMAS[name]:
        return spark.read.parquet(location.path)
    return spark.read.schema(inputs.schema(name)).parquet(location.path)


def read_raw_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read an input table including `MALFORMED_COLUMN`. Spark validates only the fields that a query reads."""
    inputs = Inputs.of(source)
    location, file_format = inputs.locate(spark, name)
    if file_format == "csv":
        return _read_csv_table(spark, inputs, name, location.path, malformed=True)
    return read_table(spark, source, name).withColumn(
        MALFORMED_COLUMN, F.lit(None).cast("string")
    )


def get_table_locations(
    spark: SparkSession, source: Source, *names: str
) -> list[Location]:
    """Return the locations of the named input tables."""
    return [Inputs.of(source).locate(spark, name)[0] for name in names]


def stream_table(
    spark: SparkSession, source: Source, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a streaming file source."""
    inputs = Inputs.of(source)
    location, file_format = inputs.locate(spark, name)
    reader = spark.readStream.format(file_format).schema(inputs.schema(name))
    if file_format == "csv":
        reader = reader.options(
            **CSV_DIALECT, multiLine=name in MULTI_LINE_TABLES, enforceSchema=False
        )
    # The file source requires a directory or glob, so pass a single file as a glob that matches only that file.
    parent, _, file_name = location.qualified().rpartition("/")
    path = location.path if location.is_folder() else f"{parent}/{{{file_name}}}"
    return reader.option("maxFilesPerTrigger", files_per_batch).load(path)

"""Distributed directory listing and byte-range file reads."""

from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter, or_
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.runtime import checkpoint_to_shared_dir
from foldwise.sources.files import Location

# Maximum number of byte ranges a task buffers before yielding a batch.
_MAX_CONCURRENT_RANGE_READS = 128


def resolve_arrow_file_system(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified path to a PyArrow file system and a path within it, for use in Python workers."""
    return fs.FileSystem.from_uri(
        quote(qualified_path.replace("s3a://", "s3://", 1), safe=":/@")
    )


def list_files(spark: SparkSession, folder: str, *suffixes: str) -> DataFrame:
    """Recursively list the relative `path` and `length` of each file that ends with one of `suffixes`.

    Directories at each depth are listed in parallel. Unlike Spark's file sources, this includes empty files.
    """
    root = Location(spark, folder).qualified()

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = resolve_arrow_file_system(root)
        for batch in batches:
            for path in batch["path"].to_pylist():
                entries = file_system.get_file_info(
                    fs.FileSelector(f"{base_path}/{path}".rstrip("/"))
                )
                paths = [entry.path[len(base_path) + 1 :] for entry in entries]
                lengths = [entry.size for entry in entries]
                yield pa.record_batch([paths, lengths], batch.schema)

    # Directories are the entries with a null length.
    levels = []
    dirs_df = spark.range(1, numPartitions=1).selectExpr(
        "'' AS path", "bigint(NULL) AS length"
    )
    while not levels or not dirs_df.isEmpty():
        levels.append(
            checkpoint_to_shared_dir(
                dirs_df.mapInArrow(list_directories, dirs_df.schema)
            )
        )
        dirs_df = (
            levels[-1]
            .filter("length IS NULL")
            .repartition(spark.sparkContext.defaultParallelism, "path")
        )
    files_df = reduce(DataFrame.union, levels).dropna()
    return files_df.filter(
        reduce(or_, (F.col("path").endswith(suffix) for suffix in suffixes))
    )


def with_file_bytes(
    df: DataFrame, output_col: str, folder: str, path: Column, start: str, size: str
) -> DataFrame:
    """Add a binary column with `size` bytes read at offset `start` from the file at `path`, relative to `folder`.

    `start` and `size` are SQL expressions. Only the requested ranges are read, so files can be
    arbitrarily large and many tasks can read the same file in parallel.
    """
    root = Location(df.sparkSession, folder).qualified()
    range_cols = ["_path", "_start", "_size"]

    def read_ranges(
        requests: pa.RecordBatch, file_system: fs.FileSystem, base_path: str
    ) -> Iterator[bytes]:
        for name, ranges in groupby(
            zip(*requests.to_pydict().values()), key=itemgetter(0)
        ):
            with file_system.open_input_file(f"{base_path}/{name}") as file:
                yield from (
                    file.read_at(n_bytes, offset) for _, offset, n_bytes in ranges
                )

    def append_bytes_column(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        file_system, base_path = resolve_arrow_file_system(root)
        for batch in batches:
            for chunk_start in range(0, len(batch), _MAX_CONCURRENT_RANGE_READS):
                chunk = batch.slice(chunk_start, _MAX_CONCURRENT_RANGE_READS)
                content = pa.array(
                    read_ranges(chunk.select(range_cols), file_system, base_path),
                    pa.binary(),
                )
                yield chunk.drop_columns(range_cols).append_column(output_col, content)

    ranges_df = df.withColumns(
        dict(
            zip(
                range_cols,
                [path, F.expr(f"bigint({start})"), F.expr(f"bigint({size})")],
            )
        )
    )
    return ranges_df.mapInArrow(
        append_bytes_column,
        df.withColumn(output_col, F.lit(None).cast("binary")).schema,
    )

"""SparkSession setup and execution utilities shared by all jobs."""

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from urllib.parse import unquote

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwise.sources.files import Location

Item = TypeVar("Item")
Result = TypeVar("Result")

# Broadcast thresholds. Lookup tables are narrow, so these limits keep them within a few tens of megabytes.
BROADCAST_ROWS = 500_000
BROADCAST_TEXT_BYTES = 32 * 2**20
# Typical Parquet row group size, which is the smallest split a task can read.
SPLIT_BYTES = 128 * 2**20
# Maximum input size per task for compute-heavy stages.
TASK_BYTES = 64 * 2**20
# Row groups are sized after compression, and readers decode thousands of rows at once. Without
# this limit, a row group of highly compressed images could decompress to gigabytes.
IMAGES_PER_ROW_GROUP = 128
# Executor storage budget per core, shared by all concurrent model fits.
STORAGE_BYTES_PER_CORE = 256 * 2**20

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing each column's call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_storage_reservations: list[float] = []
_storage_freed = threading.Condition()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a SparkSession with adaptive query execution enabled. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("foldwise").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by `spark.checkpoint.dir`.

    Only local sessions fall back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="foldwise-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/foldwise-{uuid.uuid4().hex}"


def checkpoint_to_shared_dir(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def write_and_reload(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table in overwrite mode and read it back."""
    writer = rows.write.mode("overwrite").partitionBy(*partition_by)
    if "data:binary" in rows.schema.simpleString():
        writer = writer.option("parquet.block.row.count.limit", IMAGES_PER_ROW_GROUP)
    writer.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def staged(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet in a new scratch directory that is deleted on application exit.

    Unlike a checkpoint, the result is compressed, supports column pruning and has a known size.
    """
    scratch_dir = Location(rows.sparkSession, new_scratch_path(rows.sparkSession))
    staged_df = write_and_reload(rows, scratch_dir.path)
    scratch_dir.remove_on_exit()
    return staged_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for an iterative fit and unpersist on exit. An already cached DataFrame is left as is."""
    storage_level = rows.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def get_cache_budget(spark: SparkSession) -> int:
    """Return the total cache budget, in bytes, for all concurrent fits."""
    return spark.sparkContext.defaultParallelism * STORAGE_BYTES_PER_CORE


@contextmanager
def reserve_storage(spark: SparkSession, n_bytes: float) -> Iterator[None]:
    """Block until `n_bytes` of the cache budget can be reserved. A request larger than the budget runs alone."""
    budget = get_cache_budget(spark)
    with _storage_freed:
        _storage_freed.wait_for(
            lambda: not _storage_reservations
            or sum(_storage_reservations) + n_bytes <= budget
        )
        _storage_reservations.append(n_bytes)
    try:
        yield
    finally:
        with _storage_freed:
            _storage_reservations.remove(n_bytes)
            _storage_freed.notify_all()


def choose_partition_count(spark: SparkSession, input_bytes: float = 0) -> int:
    """Return a partition count for a compute-heavy stage that uses every core and keeps task inputs small."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(
        spark.sparkContext.defaultParallelism,
        int(shuffle_partitions or 1),
        math.ceil(input_bytes / TASK_BYTES),
    )


def get_source_bytes(rows: DataFrame) -> int:
    """Return the total size of the source files of `rows`, using Spark's existing file listing."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    ]
    return sum(scan.relation().sizeInBytes() for scan in scans)


def dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition `rows` by `keys`, deriving the partition count from the size of the source files."""
    return rows.repartition(
        choose_partition_count(rows.sparkSession, get_source_bytes(rows)), *keys
    )


def has_few_small_files(rows: DataFrame) -> bool:
    """Return whether the input files are too few and too small to provide a split for every core."""
    spark = rows.sparkSession
    files = rows.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if not 0 < len(files) < cores:
        return False
    return (
        sum(Location(spark, unquote(file)).size() for file in files)
        < cores * SPLIT_BYTES
    )


def repartition_small_input(rows: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a small input across all cores before a compute-heavy stage. Large inputs are not shuffled.

    Passing a unique key lets downstream aggregations and windows on that key reuse the partitioning.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores, *unique_key) if has_few_small_files(rows) else rows


def can_broadcast(table: DataFrame, size: int | None = None) -> bool:
    """Return whether a table of primitive columns is within the row count and text size broadcast thresholds."""
    length_aggs = [
        F.sum(F.octet_length(name))
        for name, dtype in table.dtypes
        if dtype in ("string", "binary")
    ]
    if size is not None and (size > BROADCAST_ROWS or not length_aggs):
        return size <= BROADCAST_ROWS
    size, *lengths = table.agg(F.count("*"), *length_aggs).first()
    return size <= BROADCAST_ROWS and sum(filter(None, lengths)) <= BROADCAST_TEXT_BYTES


def prepare_lookup_table(table: DataFrame, size: int | None = None) -> DataFrame:
    """Add a join hint to a narrow lookup table: broadcast if it is small, otherwise sort-merge.

    If the row count `size` is not given, the table is checkpointed and measured. Above the thresholds,
    both sides are shuffled and adaptive query execution splits skewed partitions.
    """
    table = checkpoint_to_shared_dir(table) if size is None else table
    return F.broadcast(table) if can_broadcast(table, size) else table.hint("merge")


def create_local_df(
    spark: SparkSession, records: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from small driver-side results, such as one score per candidate."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [dict(zip(struct.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, schema=to_arrow_schema(struct)), struct
    )


def map_concurrently(
    spark: SparkSession,
    work: Callable[[Item], Result],
    items: Iterable[Item],
    threads: int = 8,
) -> list[Result]:
    """Apply `work` to each item in a thread pool so their Spark jobs run concurrently. Preserves input order."""
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)

"""Incremental upserts from a streaming aggregation into a keyed Parquet table."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from foldwise.runtime import cached, create_local_df, choose_partition_count
from foldwise.sources.files import Location
from foldwise.sources.sinks import JobOutput

_MANIFEST_FILE = "_LIVE_FOLDERS"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class UpsertTable:
    """A merge-on-read table stored as one Parquet folder per micro-batch. Reads return the latest row per key.

    Each batch writes only the changed keys, followed by a manifest of the live folders. Replaying a batch
    overwrites both, so writes are idempotent. Once there are `snapshot_every` live folders, the next batch compacts
    the preceding deltas, and includes the base folder only if the deltas have reached half its size. This keeps
    the number of folders per read small while rarely rewriting a large table.

    Superseded folders written by this run are deleted at the next compaction. Those from earlier runs are retained.
    """

    def __init__(
        self,
        folder: Location,
        keys: Sequence[str],
        schema: StructType,
        snapshot_every: int = 20,
    ):
        self.folder = folder
        self.keys = list(keys)
        self.schema = schema
        self.snapshot_every = snapshot_every
        self._written: set[str] = set()

    def _live_folders(self, before_batch_id: int | None) -> list[str]:
        """Return the live folders in batch order, as of just before the given batch or, if None, the latest one."""
        if before_batch_id is None:
            manifests = self.folder.matches(f"*/{_MANIFEST_FILE}")[-1:]
        else:
            manifests = (
                [f"{before_batch_id - 1:012d}/{_MANIFEST_FILE}"]
                if before_batch_id
                else []
            )
        return [
            name
            for manifest in manifests
            for name in (self.folder / manifest).read_text().split()
        ]

    def _latest(self, versions_df: DataFrame, order_col: str) -> DataFrame:
        latest_row = F.max_by(F.struct(*self.schema.names), order_col)
        return (
            versions_df.groupBy(*self.keys).agg(latest_row.alias("row")).select("row.*")
        )

    def _read(
        self, folder_names: Sequence[str], keys_df: DataFrame | None = None
    ) -> DataFrame:
        if not folder_names:
            return create_local_df(self.folder.spark, [], self.schema)
        df = self.folder.spark.read.schema(self.schema).parquet(
            *(f"{self.folder.path}/{name}" for name in folder_names)
        )
        versions_df = df.select("*", "_metadata.file_path")
        if keys_df is not None:
            versions_df = versions_df.join(
                keys_df,
                [versions_df[key].eqNullSafe(keys_df[key]) for key in self.keys],
                "left_semi",
            )
        return (
            versions_df.select(*self.schema.names)
            if len(folder_names) == 1
            else self._latest(versions_df, "file_path")
        )

    def read(
        self, before_batch_id: int | None = None, keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key, optionally as of just before a batch or only for the keys in `keys_df`."""
        return self._read(self._live_folders(before_batch_id), keys_df)

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert the rows of one micro-batch. Batch IDs must be consecutive, starting at 0."""
        batch_folder = f"{batch_id:012d}"
        live_folders = self._live_folders(batch_id)
        retained_folders = live_folders
        if len(live_folders) >= self.snapshot_every:
            base_size, *delta_sizes = (
                (self.folder / folder).size() for folder in live_folders
            )
            retained_folders = (
                live_folders[:1] if 2 * sum(delta_sizes) < base_size else []
            )
            existing_df = self._read(live_folders[len(retained_folders) :]).withColumn(
                "_new", F.lit(0)
            )
            updates_df = self._latest(
                existing_df.unionByName(updates_df.withColumn("_new", F.lit(1))), "_new"
            )
            for superseded_folder in self._written - set(live_folders):
                (self.folder / superseded_folder).remove()
            self._written &= set(live_folders)
        updates_df.write.parquet((self.folder / batch_folder).path, mode="overwrite")
        (self.folder / batch_folder / _MANIFEST_FILE).write_text(
            " ".join([*retained_folders, batch_folder])
        )
        self._written.add(batch_folder)


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs that are fixed when a streaming query starts.

    There is no watermark, so state grows without bound and is kept on disk in RocksDB, with one store per core.
    """
    defaults = {
        _STATE_STORE_PROVIDER_KEY: _ROCKSDB_PROVIDER,
        "spark.sql.shuffle.partitions": str(choose_partition_count(spark)),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _run_stream(
    writer: DataStreamWriter, table: UpsertTable, trigger_interval: str | None
) -> DataFrame:
    writer = writer.option("checkpointLocation", f"{table.folder.path}_checkpoint")
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with _state_store_defaults(table.folder.spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return table.read()


def upsert_aggregates(
    aggregates_df: DataFrame,
    keys: Sequence[str],
    output: JobOutput,
    table_name: str,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Upsert a streaming aggregation into `table_name` and return the table's contents.

    By default, the query processes all available files and then stops. With a `trigger_interval` such as
    '1 minute', it runs until stopped. Rerunning with the same output resumes from the checkpoint.
    """
    table = UpsertTable(output.folder / table_name, keys, aggregates_df.schema)
    return _run_stream(
        aggregates_df.writeStream.outputMode("update").foreachBatch(table.upsert),
        table,
        trigger_interval,
    )


def upsert_running_sums(
    stream_df: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    table: UpsertTable,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Aggregate each micro-batch with `aggregate_fn` and add the sums to the table's running totals.

    Triggers and checkpointing work as in `upsert_aggregates`. Unlike a streaming aggregation, `aggregate_fn` can
    inspect a batch to decide what other data to read.
    """
    sum_exprs = [
        F.sum(name).alias(name) for name in table.schema.names if name not in table.keys
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as cached_df, cached(aggregate_fn(cached_df)) as sums_df:
            table.upsert(
                sums_df.unionByName(table.read(batch_id, sums_df))
                .groupBy(*table.keys)
                .agg(*sum_exprs),
                batch_id,
            )

    return _run_stream(
        stream_df.writeStream.foreachBatch(process_batch), table, trigger_interval
    )

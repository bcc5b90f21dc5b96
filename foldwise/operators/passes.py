"""Distributed tree aggregation of model-sized arrays, used for each pass of the iterative solvers."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from foldwise.functions.batches import to_numpy_matrix, to_numpy_vector

# Reduces a record batch to arrays whose shapes must not depend on the batch.
BatchAggregator = Callable[[pa.RecordBatch], Iterable[ArrayLike]]

# Maximum number of partial sums merged by any one task or by the driver.
FAN_IN = 128

_PARTIAL_SUM_SCHEMA = pa.schema(
    {"values": pa.list_(pa.binary()), "shapes": pa.list_(pa.list_(pa.int64()))}
)


def _sum_arrays(terms: Iterable[Iterable[ArrayLike]]) -> list[np.ndarray]:
    total = []
    for term in terms:
        arrays = [np.asarray(array, np.float64) for array in term]
        total = (
            [np.add(*pair) for pair in zip(total, arrays, strict=True)]
            if total
            else arrays
        )
    return total


def _deserialize_arrays(
    values: list[bytes], shapes: list[list[int]]
) -> list[np.ndarray]:
    return [
        np.frombuffer(buffer).reshape(shape) for buffer, shape in zip(values, shapes)
    ]


def _merge_partial_sums(partial_sums: pa.RecordBatch) -> list[np.ndarray]:
    return _sum_arrays(_deserialize_arrays(**row) for row in partial_sums.to_pylist())


def _compute_partial_sums(df: DataFrame, aggregate_batch: BatchAggregator) -> DataFrame:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if total := _sum_arrays(map(aggregate_batch, filter(len, batches))):
            serialized = {
                "values": [array.tobytes() for array in total],
                "shapes": [array.shape for array in total],
            }
            yield pa.RecordBatch.from_pylist([serialized], _PARTIAL_SUM_SCHEMA)

    return df.mapInArrow(sum_partition, from_arrow_schema(_PARTIAL_SUM_SCHEMA))


class TreeAggregator:
    """Sum per-batch aggregates over a DataFrame's Arrow batches, with one full pass per call.

    Each task reduces its partition to one set of arrays, and these are merged by tree reduction.
    Cache the DataFrame if it is aggregated more than once.
    """

    def __init__(self, df: DataFrame):
        self.rows = df
        self.partitions = df.rdd.getNumPartitions()

    def total(self, aggregate_batch: BatchAggregator) -> list[np.ndarray]:
        """Sum each array returned by `aggregate_batch` over all batches."""
        partial_sums_df, n_partitions = (
            _compute_partial_sums(self.rows, aggregate_batch),
            self.partitions,
        )
        while n_partitions > FAN_IN:
            n_partitions = -(-n_partitions // FAN_IN)
            partial_sums_df = _compute_partial_sums(
                partial_sums_df.repartition(n_partitions), _merge_partial_sums
            )
        total = _sum_arrays(
            _deserialize_arrays(*row) for row in partial_sums_df.collect()
        )
        if not total:
            raise ValueError("there are no rows to fit on")
        return total


def with_subset_flags(
    df: DataFrame, subsets: Sequence[str], label: str = "label"
) -> DataFrame:
    """Select `features`, the label and one membership flag per subset, as `split_batch_by_subset` expects."""
    flag_exprs = (f"{subset} AS inside{index}" for index, subset in enumerate(subsets))
    return df.selectExpr("features", f"{label} AS label", *flag_exprs)


def split_batch_by_subset(batch: pa.RecordBatch) -> list[tuple[np.ndarray, np.ndarray]]:
    """Split a batch from `with_subset_flags` into one (features, labels) pair per subset."""
    features = to_numpy_matrix(batch["features"])
    labels = to_numpy_vector(batch["label"])
    return [
        (features[mask], labels[mask])
        for mask in map(to_numpy_vector, batch.columns[2:])
    ]

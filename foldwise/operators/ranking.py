"""Row numbers, running totals and exact quantiles without a window over a whole table or group.

Rows are range-partitioned on the group and sort keys together, so a skewed group is spread over
as many partitions as it needs. Each partition is processed independently and then offset by the
totals of the preceding partitions. Range boundaries are sampled and vary between jobs, so sorted
data that is read more than once is checkpointed.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.numeric import nested_literal
from foldwise.runtime import (
    checkpoint_to_shared_dir,
    create_local_df,
    prepare_lookup_table,
)

# Number of low bits in which monotonically_increasing_id stores a row's index within its partition.
_INDEX_BITS = 33


def with_range_partition(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Range-partition by `order_cols` into roughly equal partitions and add the partition id as `_part`."""
    return df.repartitionByRange(*order_cols).withColumn(
        "_part", F.spark_partition_id()
    )


def exclusive_running_sum(
    value_col: str, partition_cols: Sequence[str], order_col: str
) -> Column:
    """Sum `value_col` over the preceding rows of a window partition, which must be bounded in size."""
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value_col).over(window), F.lit(0))


def _sort_into_partitions(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Sort and checkpoint the rows, adding the partition id `_part` and the index within it, `_index`."""
    index = F.monotonically_increasing_id().bitwiseAND(2**_INDEX_BITS - 1)
    return checkpoint_to_shared_dir(
        with_range_partition(df, order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_index", index)
    )


def add_row_numbers(
    df: DataFrame, *order_cols: str, name: str = "position"
) -> tuple[DataFrame, int]:
    """Add 0-based row numbers by `order_cols`, which must form a unique key; also return the row count."""
    sorted_df = _sort_into_partitions(df, order_cols)
    sizes = dict(sorted_df.groupBy("_part").count().collect())
    offsets = list(
        accumulate(
            (
                sizes.get(partition_id, 0)
                for partition_id in range(max(sizes, default=0) + 1)
            ),
            initial=0,
        )
    )
    row_number = nested_literal(offsets, "array<bigint>")[F.col("_part")] + F.col(
        "_index"
    )
    return sorted_df.withColumn(name, row_number).drop("_part", "_index"), offsets[-1]


def get_values_at_ranks(
    df: DataFrame,
    value_col: str,
    group_col: str,
    ranks_fn: Callable[[int], Sequence[int]],
) -> dict:
    """Look up values by 0-based rank within each group of a low-cardinality column, such as a class label.

    `ranks_fn` maps a group's size to the requested ranks. The result maps each group to its values in
    that order, with None for a rank past the end.
    """
    sorted_df = _sort_into_partitions(
        df.select(group_col, value_col), [group_col, value_col]
    )
    spans = defaultdict(list)
    for group, *span in (
        sorted_df.groupBy(group_col, "_part")
        .agg(F.min("_index"), F.count("*"))
        .collect()
    ):
        spans[group].append(span)

    def get_row_id(group, rank: int) -> int:
        for partition_id, first_index, size in sorted(spans[group]):
            if rank < size:
                return (partition_id << _INDEX_BITS) + first_index + rank
            rank -= size
        return -1

    group_sizes = {group: sum(size for _, _, size in spans[group]) for group in spans}
    ids_by_group = {
        group: [get_row_id(group, rank) for rank in ranks_fn(size)]
        for group, size in group_sizes.items()
    }
    indexed_df = sorted_df.select(
        F.expr(f"shiftleft(bigint(_part), {_INDEX_BITS}) + _index").alias("_address"),
        value_col,
    )
    target_ids = nested_literal(
        [row_id for row_ids in ids_by_group.values() for row_id in row_ids],
        "array<bigint>",
    )
    values_by_id = dict(
        indexed_df.filter(F.array_contains(target_ids, F.col("_address"))).collect()
    )
    return {
        group: [values_by_id.get(row_id) for row_id in row_ids]
        for group, row_ids in ids_by_group.items()
    }


def with_running_totals(
    df: DataFrame, order_col: str, group_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """For each value column, add its exclusive running sum `<name>_below` and its group total `<name>_total`.

    `order_col` must be unique within a group, so aggregate ties first.
    """
    partitioned_df = checkpoint_to_shared_dir(
        with_range_partition(df, [*group_cols, order_col])
    )
    partition_totals_df = partitioned_df.groupBy("_part", *group_cols).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets_df = partition_totals_df.select(
        "_part",
        *group_cols,
        *(
            exclusive_running_sum(name, group_cols, "_part").alias(f"{name}_below")
            for name in value_cols
        ),
        *(
            F.sum(name).over(Window.partitionBy(*group_cols)).alias(f"{name}_total")
            for name in value_cols
        ),
    )
    running_sums = {
        f"{name}_below": F.col(f"{name}_below")
        + exclusive_running_sum(name, ["_part", *group_cols], order_col)
        for name in value_cols
    }
    return (
        partitioned_df.join(offsets_df.hint("merge"), ["_part", *group_cols])
        .withColumns(running_sums)
        .drop("_part")
    )


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    probabilities: Sequence[float],
) -> DataFrame:
    """Compute exact `quantiles` for a small number of groups, interpolating at rank q*(n-1) for each probability q.

    Per-partition counts identify the partitions that contain a required rank, and only those are sorted.
    """
    counts_df = checkpoint_to_shared_dir(
        with_range_partition(
            df.groupBy(*group_cols, value_col).agg(F.count("*").alias("_n")),
            [*group_cols, value_col],
        )
    )
    sizes_by_group = defaultdict(dict)
    target_partitions = []
    for partition_id, *group, size in (
        counts_df.groupBy("_part", *group_cols).agg(F.sum("_n")).collect()
    ):
        sizes_by_group[tuple(group)][partition_id] = size
    for group, partition_sizes in sizes_by_group.items():
        offset, total = 0, sum(partition_sizes.values())
        for partition_id, size in sorted(partition_sizes.items()):
            if any(
                offset - 1 < (total - 1) * probability < offset + size
                for probability in probabilities
            ):
                target_partitions.append((partition_id, *group, offset, total))
            offset += size
    schema = counts_df.selectExpr(
        "_part", *group_cols, "_n AS _n_below", "_n AS _n_total"
    ).schema
    pruned_df = counts_df.join(
        prepare_lookup_table(
            create_local_df(df.sparkSession, target_partitions, schema),
            len(target_partitions),
        ),
        ["_part", *group_cols],
    )
    ranked_df = pruned_df.withColumn(
        "_n_below",
        F.col("_n_below")
        + exclusive_running_sum("_n", ["_part", *group_cols], value_col),
    )

    def get_value_at(rank: Column) -> Column:
        return F.max(F.when(F.col("_n_below") <= rank, F.col(value_col)))

    def interpolate_quantile(probability: float) -> Column:
        fractional_rank = (F.col("_n_total") - 1) * probability
        low = get_value_at(F.floor(fractional_rank))
        high = get_value_at(F.ceil(fractional_rank))
        return low + (high - low) * F.max(fractional_rank - F.floor(fractional_rank))

    return ranked_df.groupBy(*group_cols).agg(
        F.array(*map(interpolate_quantile, probabilities)).alias("quantiles")
    )

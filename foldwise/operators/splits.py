"""Deterministic holdouts, folds and chunks that depend only on row keys, never on file layout.

Holdouts and folds are computed as cutoffs on narrow key columns and applied as comparisons, so
the feature columns are not shuffled.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.numeric import nested_literal, shuffle_key
from foldwise.operators.ranking import add_row_numbers, get_values_at_ranks
from foldwise.runtime import get_source_bytes, choose_partition_count

# Sorts after every hexadecimal digest.
_SHUFFLE_KEY_UPPER_BOUND = "g"
# Digest prefix length for each successive pass; a pass returns at most 16^4 counts per cutoff.
_PREFIX_LENGTHS = (2, *range(6, 32, 4), 32)


def ceil_percent(total: int, percent: int) -> int:
    """Return `percent`% of `total`, rounded up, using exact integer arithmetic."""
    return -(-total * percent // 100)


def with_shuffle_key(df: DataFrame, seed: int, *key_cols: str) -> DataFrame:
    """Add `draw`, a seeded hash of the key columns that defines a reproducible random order."""
    return df.withColumn("draw", shuffle_key(seed, *key_cols))


def find_shuffle_key_cutoffs(
    df: DataFrame, sizes_fn: Callable[[int], Sequence[int]]
) -> tuple[int, list[str]]:
    """For each target size, find a cutoff string such that exactly that many rows have `draw` below it.

    `sizes_fn` maps the row count, which is also returned, to the target sizes. Shuffle keys are uniformly
    distributed, so counting by increasingly long prefixes finds a cutoff in two to four passes without a sort.
    Rows with the same key are never split; they all fall after the cutoff.
    """

    def count_by_prefix(candidates_df: DataFrame, length: int) -> list:
        return sorted(
            candidates_df.groupBy(F.substring("draw", 1, length)).count().collect()
        )

    def refine_cutoff(prefix: str, remaining: int, counts: list) -> tuple[str, int]:
        for longer_prefix, count in counts:
            if longer_prefix.startswith(prefix):
                if remaining < count:
                    return longer_prefix, remaining
                remaining -= count
        return _SHUFFLE_KEY_UPPER_BOUND, 0

    counts = count_by_prefix(df, _PREFIX_LENGTHS[0])
    total = sum(count for _, count in counts)
    cutoffs = [refine_cutoff("", size, counts) for size in sizes_fn(total)]
    for previous_length, length in zip(_PREFIX_LENGTHS, _PREFIX_LENGTHS[1:]):
        unresolved_prefixes = [prefix for prefix, remaining in cutoffs if remaining]
        if not unresolved_prefixes:
            break
        counts = count_by_prefix(
            df.filter(
                F.substring("draw", 1, previous_length).isin(unresolved_prefixes)
            ),
            length,
        )
        cutoffs = [
            refine_cutoff(prefix, remaining, counts) if remaining else (prefix, 0)
            for prefix, remaining in cutoffs
        ]
    return total, [prefix for prefix, _ in cutoffs]


def with_holdout(df: DataFrame, size_fn: Callable[[int], int]) -> DataFrame:
    """Replace `draw` with `held_out`, true for exactly the first `size_fn(n)` of the n rows ordered by `draw`."""
    _, (cutoff,) = find_shuffle_key_cutoffs(df, lambda total: [size_fn(total)])
    return df.withColumn("held_out", F.col("draw") < cutoff).drop("draw")


def with_stratified_folds(
    df: DataFrame,
    folds: int | Mapping[str, int],
    order_col: str = "id",
    label_col: str = "label",
) -> DataFrame:
    """Add `fold` by splitting each class into contiguous blocks along `order_col`, larger blocks first.

    Pass a mapping of column names to fold counts to add several fold columns with a single sort.
    """
    fold_counts = {"fold": folds} if isinstance(folds, int) else folds
    boundary_specs = [
        (name, count, fold)
        for name, count in fold_counts.items()
        for fold in range(1, count)
    ]

    def get_start_ranks(size: int) -> list[int]:
        return [
            fold * (size // count) + min(fold, size % count)
            for _, count, fold in boundary_specs
        ]

    fold_starts = get_values_at_ranks(df, order_col, label_col, get_start_ranks)
    classes = [label for label in fold_starts if label is not None]
    dtypes = dict(df.dtypes)
    class_index = F.coalesce(
        F.array_position(
            nested_literal(classes, f"array<{dtypes[label_col]}>"), F.col(label_col)
        ),
        F.lit(0),
    )
    fold_exprs = {name: F.lit(0) for name in fold_counts}
    for index, (name, _, _) in enumerate(boundary_specs):
        class_boundaries = [
            fold_starts[label][index] if label in fold_starts else None
            for label in [None, *classes]
        ]
        reached_boundary = (
            F.col(order_col)
            >= nested_literal(class_boundaries, f"array<{dtypes[order_col]}>")[
                class_index
            ]
        )
        fold_exprs[name] += F.coalesce(reached_boundary.cast("int"), F.lit(0))
    return df.withColumns(fold_exprs)


def with_alternating_split(df: DataFrame, order_col: str = "id") -> DataFrame:
    """Add `held_out`, true for rows with an odd 0-based row number when sorted by `order_col`."""
    numbered_df, _ = add_row_numbers(df, order_col)
    return numbered_df.withColumn("held_out", F.col("position") % 2 == 1).drop(
        "position"
    )


def assign_chunks(
    df: DataFrame, chunk_size: int, order_col: str = "id"
) -> tuple[DataFrame, int]:
    """Add a 0-based `chunk_id` for contiguous chunks along `order_col`; also return the row count."""
    numbered_df, total = add_row_numbers(df, order_col)
    return (
        numbered_df.withColumn("chunk_id", F.expr(f"position div {chunk_size}")).drop(
            "position"
        ),
        total,
    )


def with_chunk_split(
    df: DataFrame, chunk_size: int, seed: int, order_col: str = "id"
) -> DataFrame:
    """Add `chunk_id` for contiguous chunks along `order_col`, and a random `split` within each chunk.

    15% of a chunk, rounded up, is 'test'; 80% of the rest, rounded down, is 'train'; the remainder
    is 'calibrate'. `place` is the row's random rank in its chunk. The result is partitioned by chunk.
    """
    chunked_df, total = assign_chunks(df, chunk_size, order_col)
    chunk_window = Window.partitionBy("chunk_id").orderBy(
        F.xxhash64(F.lit(seed), order_col), order_col
    )
    size_sql = f"least({chunk_size}, {total} - chunk_id * {chunk_size})"
    test_size_sql = f"((15 * {size_sql} + 99) div 100)"
    split_sql = f"""CASE WHEN place <= {test_size_sql} THEN 'test'
                     WHEN place <= {test_size_sql} + (4 * ({size_sql} - {test_size_sql})) div 5 THEN 'train'
                     ELSE 'calibrate' END"""
    partitioned_df = chunked_df.repartition(
        choose_partition_count(df.sparkSession, get_source_bytes(df)), "chunk_id"
    )
    return partitioned_df.withColumn(
        "place", F.row_number().over(chunk_window)
    ).withColumn("split", F.expr(split_sql))

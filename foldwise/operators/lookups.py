"""Lookup joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.runtime import (
    checkpoint_to_shared_dir,
    can_broadcast,
    prepare_lookup_table,
    choose_partition_count,
)

# A key is salted if its row count exceeds the average partition size, clamped to these bounds.
_FEWEST_ROWS, ROWS_PER_KEY = 64, 1_000_000


def salted_lookup_join(
    df: DataFrame, table: DataFrame, key: str | Sequence[str], salt_source: Column | str
) -> DataFrame:
    """Left-join `df` to a lookup table of any size that has one row per `key`.

    Hot keys are detected by row count and salted with a hash of `salt_source`, which should vary within each
    key. The matching lookup row is replicated once per salt value.
    """
    key = [key] if isinstance(key, str) else list(key)
    rows_per_salt = min(
        max(df.count() // choose_partition_count(df.sparkSession), _FEWEST_ROWS),
        ROWS_PER_KEY,
    )
    salt_counts_df = df.groupBy(key).agg(
        F.ceil(F.count("*") / rows_per_salt).alias("_shares")
    )
    hot_keys_df = checkpoint_to_shared_dir(salt_counts_df.filter("_shares > 1"))
    if not (n_hot_keys := hot_keys_df.count()):
        return df.join(table.hint("merge"), key, "left")
    hot_keys_df = prepare_lookup_table(hot_keys_df, n_hot_keys)
    n_salts = F.coalesce("_shares", F.lit(1))
    salted_df = df.join(hot_keys_df, key, "left").withColumn(
        "_share", F.pmod(F.xxhash64(salt_source), n_salts)
    )
    replicated_df = table.join(hot_keys_df, key, "left").withColumn(
        "_share", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted_df.drop("_shares")
        .join(replicated_df.drop("_shares").hint("merge"), [*key, "_share"], "left")
        .drop("_share")
    )


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    key: str | Sequence[str],
    salt_source: Column | str,
    size: int | None = None,
) -> DataFrame:
    """Left-join a narrow lookup table, broadcasting it if it is small and using `salted_lookup_join` otherwise.

    If `size` is not given, the table is checkpointed before it is sized, so it is only computed once.
    """
    table = checkpoint_to_shared_dir(table) if size is None else table
    if can_broadcast(table, size):
        return df.join(
            F.broadcast(table), key if isinstance(key, str) else list(key), "left"
        )
    return salted_lookup_join(df, table, key, salt_source)

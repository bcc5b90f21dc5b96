"""Near-duplicate document detection using SimHash fingerprints (Charikar 2002)."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from foldwise.functions.numeric import quote_identifier
from foldwise.llm.arrays import (
    lengths_to_offsets,
    flatten_strings,
    offsets_to_segment_ids,
    concat_ranges,
)
from foldwise.llm.columns import (
    ColumnOrName,
    chunked_udf,
    unique_column_name,
    sanitize_text,
)
from foldwise.llm.components import connected_components
from foldwise.llm.covering import find_hamming_edges
from foldwise.llm.words import NON_SPACE, split_words
from foldwise.operators.lookups import salted_lookup_join
from foldwise.runtime import (
    dealt,
    prepare_lookup_table,
    get_source_bytes,
    staged,
    choose_partition_count,
)

# Matches the seed of Spark's built-in `xxhash64`.
_SEED = 42
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def _compute_fingerprints(texts: pa.Array, shingle: int) -> pa.Array:
    words = split_words(texts, NON_SPACE)
    data, word_offsets = flatten_strings(words.strings)
    joined = np.insert(data, word_offsets[1:], ord(" ")).tobytes()
    offsets = word_offsets + np.arange(len(word_offsets))
    widths = np.minimum(words.counts, shingle)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    slices = map(
        slice,
        offsets[starts].tolist(),
        (offsets[starts + np.repeat(widths, shingle_counts)] - 1).tolist(),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(joined.__getitem__, slices), repeat(_SEED)),
        "<u8",
        len(starts),
    )

    bin_offsets = offsets_to_segment_ids(lengths_to_offsets(shingle_counts)) * 256
    histograms = (
        np.bincount(bin_offsets + byte, minlength=256 * len(texts))
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BYTE_TO_BITS for histogram in histograms]
    )
    return pa.array(
        np.packbits(2 * bit_counts > shingle_counts[:, None], bitorder="little").view(
            "<i8"
        )
    )


def fingerprint(text: ColumnOrName, shingle: int = 3) -> Column:
    """Compute a 64-bit SimHash by bitwise majority vote over the XXH64 hashes of the text's word shingles.

    Text is split on ASCII whitespace and A-Z is lowercased. Every occurrence of a shingle counts, and tied bits
    are 0. Text with fewer than `shingle` words forms a single shingle; null or blank text has fingerprint 0.
    """
    if shingle < 1:
        raise ValueError("a shingle has at least one word")
    return chunked_udf(lambda texts: _compute_fingerprints(texts, shingle), "bigint")(
        sanitize_text(text)
    )


def _cluster_fingerprints(
    fingerprints_df: DataFrame, order_col: ColumnOrName, distance: int
) -> DataFrame:
    """Return each distinct `fingerprint` with its minimum `order_col` as `first` and its component's `root`.

    Fingerprints are deduplicated first, so exact duplicates are never shuffled to an anchor in the edge search.
    """
    distinct_df = staged(
        fingerprints_df.groupBy("fingerprint").agg(F.min(order_col).alias("first"))
    )
    roots_df = connected_components(
        find_hamming_edges(distinct_df, distance)
    ).withColumnRenamed("node", "fingerprint")
    joined_df = distinct_df.join(roots_df.hint("merge"), "fingerprint", "left")
    return joined_df.withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle: int = 3,
    distance: int = 3,
) -> DataFrame:
    """Return each row's key, `fingerprint` and `component_id`, the smallest key in its connected component.

    Fingerprints are connected if their Hamming distance is at most `distance`, and every such pair is found. Only
    keys and fingerprints are shuffled. Null and blank texts share fingerprint 0 and are matched like any others.
    The output has one row per input row, including duplicates. `component_id` is null only if every key in the
    component is null. Extra columns are ignored.
    """
    fingerprints_df = staged(
        docs.select(
            F.col(key).alias("id"), fingerprint(text, shingle).alias("fingerprint")
        )
    )
    clusters_df = staged(_cluster_fingerprints(fingerprints_df, "id", distance))
    components_df = clusters_df.groupBy("root").agg(
        F.min("first").alias("component_id")
    )
    lookup_df = salted_lookup_join(
        clusters_df, components_df, "root", "fingerprint"
    ).select("fingerprint", "component_id")
    # Salt with the row index: it is all that distinguishes duplicate rows, and it is stable across task retries.
    salted_df = fingerprints_df.withColumn(
        "place", F.struct("id", "_metadata.row_index")
    )
    joined_df = salted_lookup_join(salted_df, lookup_df, "fingerprint", "place")
    return joined_df.select(F.col("id").alias(key), "fingerprint", "component_id")


def _first_row_per_key(df: DataFrame, name: str, order_by: Column) -> DataFrame:
    """Return the first row for each value of column `name`. Each task shuffles at most one row per key."""
    row_number_col = unique_column_name(df)
    ranked_df = df.withColumn(
        row_number_col, F.row_number().over(Window.partitionBy(name).orderBy(order_by))
    )
    return ranked_df.filter(F.col(row_number_col) == 1).drop(row_number_col)


def _select_representatives(
    df: DataFrame, keys_df: DataFrame, selected_keys_df: DataFrame, order_by: Column
) -> DataFrame:
    """Return the first row for each key in `selected_keys_df`. `keys_df` holds just the key of every row in `df`.

    Hot keys, which have more rows than an average partition, are deduplicated map-side to avoid skew. The sort is
    skipped if all keys are unique.
    """
    (
        key_col,
    ), rows_per_partition = keys_df.columns, keys_df.count() / choose_partition_count(
        df.sparkSession, get_source_bytes(df)
    )
    duplicate_keys_df = staged(keys_df.groupBy(key_col).count().filter("count > 1"))
    hot_keys_df = duplicate_keys_df.filter(F.col("count") > rows_per_partition).select(
        key_col
    )
    if num_hot_keys := hot_keys_df.count():
        hot_keys_df = prepare_lookup_table(hot_keys_df, num_hot_keys)
        df = df.join(hot_keys_df, key_col, "left_anti").union(
            _first_row_per_key(
                df.join(hot_keys_df, key_col, "left_semi"), key_col, order_by
            )
        )
    selected_df = dealt(df, key_col).join(
        selected_keys_df.hint("shuffle_hash"), key_col, "left_semi"
    )
    return (
        selected_df
        if duplicate_keys_df.isEmpty()
        else _first_row_per_key(selected_df, key_col, order_by)
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle: int = 3,
    distance: int = 3,
) -> DataFrame:
    """Keep exactly one row per `near_duplicate_groups` component: the one with the smallest key, with all columns.

    Null keys sort last, and rows that share a key are distinguished by their text. Null and blank texts form one
    group. Ties on both key and text are broken deterministically, and the tied rows need not fit in a single task.
    """
    row_key = F.concat_ws(":", F.col(key).cast("string"), F.xxhash64(text))
    sort_key = F.struct(
        F.isnull(key).alias("is_unnamed"),
        F.col(key).alias("id"),
        row_key.alias("identity"),
    )
    fingerprints_df = staged(
        docs.select(
            sort_key.alias("place"), fingerprint(text, shingle).alias("fingerprint")
        )
    )
    row_key_col = unique_column_name(docs)
    selected_keys_df = (
        _cluster_fingerprints(fingerprints_df, "place", distance)
        .groupBy("root")
        .agg(F.min("first")["identity"].alias(row_key_col))
    )
    tiebreaker = F.to_json(
        F.struct(
            *(quote_identifier(column) for column in docs.columns if column != text)
        )
    )
    keys_df = fingerprints_df.select(F.col("place.identity").alias(row_key_col))
    return _select_representatives(
        docs.withColumn(row_key_col, row_key), keys_df, selected_keys_df, tiebreaker
    ).drop(row_key_col)

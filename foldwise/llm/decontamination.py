"""Benchmark contamination detection and removal. Each corpus shard is indexed and searched by the task that reads it."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.batches import to_list_array, to_numpy_vector
from foldwise.llm.arrays import (
    is_continuation_byte,
    flatten_strings,
    lookup_indices,
    concat_ranges,
)
from foldwise.llm.columns import (
    to_struct_array,
    with_expensive_column,
    chunked_udf,
    replace_spans,
    unique_column_name,
    sanitize_text,
)
from foldwise.llm.fm_index import FmIndex
from foldwise.llm.words import LETTERS_AND_DIGITS, TokenizedTexts, split_words
from foldwise.runtime import staged

_SPANS_SCHEMA = (
    "array<struct<first_word:bigint,end_word:bigint,start:bigint,end:bigint>>"
)
_OVERLAP_SCHEMA = f"struct<n_words:bigint,n_hit:bigint,item_ids:array<string>,spans:{_SPANS_SCHEMA},remainder:string>"
# Marks the end of a document or a run of out-of-vocabulary words. Benchmark words are numbered after it.
_SEPARATOR_SYMBOL = 1


@dataclass(frozen=True)
class _Items:
    """Benchmark items encoded as integer symbols. `bounds` holds each item's offsets into `symbols`."""

    ids: pa.Array
    vocabulary: pa.Array
    symbols: np.ndarray
    bounds: np.ndarray
    window: int

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "_Items":
        words = split_words(items["text"].combine_chunks(), LETTERS_AND_DIGITS)
        vocabulary, indices = words.distinct()
        symbols = (indices + _SEPARATOR_SYMBOL + 1).astype(np.int32)
        return cls(
            items["item_id"].combine_chunks(), vocabulary, symbols, words.bounds, window
        )

    def possible_windows(self, index: FmIndex) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and lengths of the candidate windows for a shard.

        As a prefilter, the symbols are split into tiles of half a window. Every full window contains a whole tile,
        so only the windows around a matching tile need to be searched individually.
        """
        tile_size = (self.window + 1) // 2
        word_counts = np.diff(self.bounds)
        tile_starts = np.arange(len(self.symbols) // tile_size) * tile_size
        tile_starts = tile_starts[
            index.search(
                self.symbols, tile_starts, np.full(len(tile_starts), tile_size)
            )[1]
            > 0
        ]
        starts = (tile_starts[:, None] - np.arange(tile_size)).ravel()
        starts = starts[starts >= 0]
        starts = starts[
            starts + self.window
            <= self.bounds[np.searchsorted(self.bounds, starts, "right")]
        ]
        is_short = (word_counts > 0) & (word_counts < self.window)
        return np.append(starts, self.bounds[:-1][is_short]), np.append(
            np.full(len(starts), self.window), word_counts[is_short]
        )


def _find_ngram_matches(
    items: _Items, words: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end word indices of each window match, and the distinct (document, item) pairs."""
    symbols = np.insert(
        lookup_indices(words.strings, items.vocabulary) + _SEPARATOR_SYMBOL + 1,
        words.bounds[1:],
        _SEPARATOR_SYMBOL,
    )
    word_indices = np.insert(np.arange(len(words.strings)), words.bounds[1:], -1)
    indexed_positions = np.flatnonzero(
        (symbols != _SEPARATOR_SYMBOL) | (np.roll(symbols, 1) != _SEPARATOR_SYMBOL)
    )
    index = FmIndex(
        symbols[indexed_positions], len(items.vocabulary) + _SEPARATOR_SYMBOL
    )

    starts, lengths = items.possible_windows(index)
    matches = np.stack([*index.search(items.symbols, starts, lengths), lengths])
    starts = starts[matches[1] > 0]
    matches = matches[:, matches[1] > 0]
    # Identical windows map to the same index rows, so deduplicate them and locate each only once.
    (rows, counts, lengths), phrase_ids = np.unique(
        matches, axis=1, return_inverse=True
    )
    match_starts = word_indices[
        indexed_positions[index.locate(concat_ranges(rows, counts))]
    ]

    phrase_docs = pa.table(
        {
            "phrase": np.repeat(np.arange(len(rows)), counts),
            "document": words.owners_at(match_starts),
        }
    )
    phrase_items = pa.table(
        {
            "phrase": phrase_ids.ravel(),
            "item": np.searchsorted(items.bounds, starts, "right") - 1,
        }
    )
    pairs = _drop_duplicates(phrase_docs).join(
        _drop_duplicates(phrase_items), "phrase", join_type="inner", use_threads=False
    )
    pairs = np.unique(
        np.stack([to_numpy_vector(pairs["document"]), to_numpy_vector(pairs["item"])]),
        axis=1,
    )
    return match_starts, match_starts + np.repeat(lengths, counts), pairs


def _drop_duplicates(table: pa.Table) -> pa.Table:
    return table.group_by(table.column_names, use_threads=False).aggregate([])


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, words: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent word spans within each document."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > max_ends[:-1]) | (
        np.diff(words.owners_at(starts)) > 0
    )
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def _search_shard(
    items: _Items, texts: pa.Array, earlier: pa.StructArray
) -> pa.StructArray:
    """Compute a shard's overlap with `items` and merge it with `earlier`, the result for previous benchmark parts."""
    words = split_words(texts, LETTERS_AND_DIGITS)
    starts, ends, (doc_indices, item_indices) = _find_ngram_matches(items, words)
    prev_ids = pc.struct_field(earlier, "item_ids")
    prev_spans = pc.struct_field(earlier, "spans")

    word_offsets = words.bounds[to_numpy_vector(pc.list_parent_indices(prev_spans))]
    prev_values = pc.list_flatten(prev_spans)
    starts = np.append(
        starts, to_numpy_vector(prev_values.field("first_word")) + word_offsets
    )
    starts, ends = _merge_spans(
        starts,
        np.append(ends, to_numpy_vector(prev_values.field("end_word")) + word_offsets),
        words,
    )
    span_docs, (text_bytes, text_bounds) = words.owners_at(starts), flatten_strings(
        texts
    )
    byte_offsets = np.stack(
        [text_bounds[span_docs], words.starts[starts], words.ends[ends - 1]]
    )
    doc_start, char_start, char_end = byte_offsets - np.searchsorted(
        np.flatnonzero(is_continuation_byte(text_bytes)), byte_offsets
    )
    word_offsets = words.bounds[span_docs]
    spans = to_struct_array(
        first_word=starts - word_offsets,
        end_word=ends - word_offsets,
        start=char_start - doc_start,
        end=char_end - doc_start,
    )
    spans = to_list_array(spans, np.bincount(span_docs, minlength=len(texts)))

    doc_indices = np.append(
        doc_indices, to_numpy_vector(pc.list_parent_indices(prev_ids))
    )
    prev_values = pc.list_flatten(prev_ids)
    ids = pa.concat_arrays(
        [items.ids.take(item_indices).cast(prev_values.type), prev_values]
    ).take(np.argsort(doc_indices))
    return to_struct_array(
        n_words=words.counts,
        n_hit=np.bincount(span_docs, ends - starts, len(texts)).astype(np.int64),
        item_ids=to_list_array(ids, np.bincount(doc_indices, minlength=len(texts))),
        spans=spans,
        remainder=replace_spans(texts, spans, lambda _: ""),
    )


def with_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    output_col: str = "overlap",
    text_col: str = "text",
    window: int = 13,
    shard_bytes: int = 2 * 2**20,
    benchmark_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Add a struct column describing each text's n-gram overlap with `benchmark` (columns `item_id` and `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window is `window`
    consecutive words of an item, or the whole item if it is shorter. The struct contains `n_words`, `n_hit` (the
    number of words covered by a matching window), the sorted matching `item_ids` as strings, the merged `spans` as
    end-exclusive word and code point offsets, and `remainder`, the text with those spans removed (null if there
    are no spans).

    Tasks index about `shard_bytes` of whole texts at a time, and the corpus is not shuffled. The benchmark is sized
    and shipped to the tasks in parts of about `benchmark_bytes`; each extra part costs another pass over the corpus.

    A null text or item has no words. Items with the same id count once, and items with a null id are searched but
    not listed. All rows are preserved, including duplicates, and an empty benchmark matches nothing. An existing
    `output_col` column is replaced.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text("text").alias("text")
    )
    total_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    num_parts = -(-(total_bytes or 1) // benchmark_bytes)
    temp_col = unique_column_name(docs)
    overlap = F.lit(None).cast(_OVERLAP_SCHEMA)
    for part in range(num_parts):
        part_items = _Items.of(
            items.filter(F.pmod(F.xxhash64("item_id", "text"), num_parts) == part)
            .distinct()
            .toArrow(),
            window,
        )
        search_udf = chunked_udf(
            partial(_search_shard, part_items), _OVERLAP_SCHEMA, shard_bytes
        )
        docs = with_expensive_column(
            staged(docs) if part else docs,
            temp_col,
            search_udf(sanitize_text(text_col), overlap),
        )
        overlap = F.col(temp_col)
    ids = F.sort_array(F.array_distinct(F.array_compact(overlap["item_ids"])))
    result = docs.withColumn(output_col, overlap.withField("item_ids", ids))
    return result if output_col == temp_col else result.drop(temp_col)


def is_contaminated(overlap: Column, one_word_in: int = 20) -> Column:
    """Return whether at least one word matches and the matching fraction is at least 1 / `one_word_in`."""
    return (overlap["n_hit"] > 0) & (
        overlap["n_hit"] * one_word_in >= overlap["n_words"]
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    window: int = 13,
    one_word_in: int = 20,
) -> DataFrame:
    """Drop contaminated documents, and remove benchmark passages from those below the contamination threshold.

    All other rows, including duplicates and null or empty texts, and all other columns are unchanged.
    """
    overlap_col = unique_column_name(docs)
    retained_docs = with_benchmark_overlap(
        docs, benchmark, overlap_col, text_col, window
    ).filter(~is_contaminated(F.col(overlap_col), one_word_in))
    return retained_docs.withColumn(
        text_col, F.coalesce(F.col(overlap_col)["remainder"], text_col)
    ).drop(overlap_col)

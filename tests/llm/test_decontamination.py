"""Test the FM-index and benchmark overlap detection against brute-force scans."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from foldwise.llm import jobs
from foldwise.llm.decontamination import decontaminate, with_benchmark_overlap
from foldwise.llm.fm_index import FmIndex, build_suffix_array
from foldwise.runtime import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, sha256_hex, documents, generate_text
from tests.support.tables import assert_rows_equal

BENCHMARK_SCHEMA = "item_id bigint, text string"
token_sequences = st.lists(st.integers(1, 3), max_size=300) | st.integers(0, 300).map(
    lambda n: [1, 2] * n
)


def matches(text):
    return list(
        re.finditer(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def brute_force_overlaps(texts, items, window=13):
    ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = [match[0] for match in matches(text)]
        for start in range(max(len(words) - window, 0) + 1 if words else 0):
            ids_by_ngram[tuple(words[start : start + window])] |= {str(item_id)} - {
                "None"
            }
    ngram_lengths = set(map(len, ids_by_ngram))
    for text in texts:
        word_matches = matches(text)
        words, hit_positions, item_ids = (
            tuple(match[0] for match in word_matches),
            set(),
            set(),
        )
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    item_ids |= ids_by_ngram[words[start : start + length]]
        runs = zip(
            sorted(w for w in hit_positions if w - 1 not in hit_positions),
            sorted(w for w in hit_positions if w + 1 not in hit_positions),
        )
        spans = [
            dict(
                first_word=a,
                end_word=b + 1,
                start=word_matches[a].start(),
                end=word_matches[b].end(),
            )
            for a, b in runs
        ]
        offsets = [
            0,
            *(span[bound] for span in spans for bound in ("start", "end")),
            None,
        ]
        remainder = (
            "".join(text[a:b] for a, b in zip(offsets[::2], offsets[1::2]))
            if spans
            else None
        )
        yield {
            "n_words": len(words),
            "n_hit": len(hit_positions),
            "item_ids": sorted(item_ids),
            "spans": spans,
            "remainder": remainder,
        }


@given(token_sequences)
def test_suffix_array_is_sorted(tokens):
    terminated = [*tokens, 0]
    assert build_suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda start: terminated[start:]
    )


@settings(deadline=None)
@given(token_sequences, st.lists(st.integers(1, 4), min_size=1, max_size=5))
def test_fm_index_locates_all_occurrences(tokens, pattern):
    index = FmIndex(np.array(tokens, np.int64), 4)
    (first_row,), (count,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        start
        for start in range(len(tokens))
        if tokens[start : start + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first_row, first_row + count))) == expected


@pytest.mark.parametrize(
    "window, benchmark_bytes", [(13, 2**20), (4, 2**20), (1, 2**20), (5, 300)]
)
def test_overlaps_match_brute_force(spark, window, benchmark_bytes):
    rng = random.Random(window)
    items = [
        (item_id, generate_text(rng, rng.randint(3, 30), "a é"))
        for item_id in range(8, 16)
    ]
    items += [
        (1, None),
        (2, "?!"),
        (3, "TWO, words"),
        (3, "two words"),
        (None, "many words"),
        (20, items[0][1]),
    ]
    contaminated_texts = [
        f"{generate_text(rng, 9)} {text.upper()}; {generate_text(rng, 5)} {text}"
        for _, text in items[:8]
    ]
    split_phrase_texts = ["it ends in two", "words go on"]
    texts = [
        *EDGE_CASE_TEXTS,
        *contaminated_texts,
        *split_phrase_texts,
        *(generate_text(rng, 300, "a é") for _ in range(20)),
    ]
    docs_df = documents(spark, texts).withColumn("overlap", F.lit(1))
    benchmark_df = create_local_df(spark, items, BENCHMARK_SCHEMA)
    result_df = with_benchmark_overlap(
        docs_df.coalesce(1),
        benchmark_df,
        window=window,
        benchmark_bytes=benchmark_bytes,
    )
    assert result_df.columns == docs_df.columns
    assert result_df.toArrow().sort_by("doc_id")["overlap"].to_pylist() == list(
        brute_force_overlaps(texts, items, window)
    )


def test_drops_contaminated_documents_and_removes_small_overlaps(spark):
    benchmark_text = " ".join(f"q{i}" for i in range(13))
    filler = "é " * 247
    texts = [
        f"{filler}{benchmark_text}",
        f"{filler}{benchmark_text} more",
        "clean",
        "clean",
        None,
        "",
    ]
    docs_df = documents(spark, texts, [1, 2, 3, 3, None, 5]).withColumn(
        "_work0", F.lit("mine")
    )
    clean_df = decontaminate(
        docs_df, create_local_df(spark, [(1, benchmark_text)], BENCHMARK_SCHEMA)
    )
    expected = [
        (2, f"{filler} more"),
        (3, "clean"),
        (3, "clean"),
        (None, None),
        (5, ""),
    ]
    assert_rows_equal(
        clean_df.select("doc_id", "text", "_work0"),
        [(*row, "mine") for row in expected],
    )


def test_handles_empty_benchmark_and_empty_corpus(spark):
    empty_benchmark_df = create_local_df(spark, [], BENCHMARK_SCHEMA)
    benchmark_df = create_local_df(spark, [(1, "a")], BENCHMARK_SCHEMA)
    assert decontaminate(documents(spark, ["a", None]), empty_benchmark_df).count() == 2
    assert decontaminate(documents(spark, []), benchmark_df).count() == 0


def test_job_matches_brute_force(spark, sample):
    docs = sample.records("documents")
    items = [tuple(row.values()) for row in sample.records("benchmark")]
    expected = []
    for row, overlap in zip(
        docs, brute_force_overlaps([row["text"] for row in docs], items)
    ):
        n_words, n_hit, item_ids, spans, _ = overlap.values()
        serialized_spans = ",".join(f"{span['start']}:{span['end']}" for span in spans)
        is_contaminated = 0 < n_words <= 20 * n_hit
        expected.append(
            (
                row["doc_id"],
                n_words,
                n_hit,
                len(item_ids),
                sha256_hex(",".join(item_ids)),
                is_contaminated,
                serialized_spans,
            )
        )
    assert_rows_equal(jobs.benchmark_contamination(spark, str(sample)), expected)

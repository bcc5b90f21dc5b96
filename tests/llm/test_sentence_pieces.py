"""Test encoding and decoding against the sentencepiece library."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from foldwise.llm import jobs
from foldwise.llm.inputs import DEFAULT_TOKENIZER, load_tokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, evaluate_column, sha256_hex
from tests.support.tables import assert_rows_equal


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text() | st.text(" ▁aeinst=-\n\r;é", max_size=80), max_size=6),
    st.booleans(),
)
def test_encode_matches_sentencepiece(tokenizer, library, texts, add_bos_eos):
    expected = [
        library.encode(text, add_bos=add_bos_eos, add_eos=add_bos_eos) for text in texts
    ]
    assert (
        tokenizer.encode_batch(pa.array(texts, pa.string()), add_bos_eos).to_pylist()
        == expected
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from([0, 1, 2, 35, 172, 198, 259, 28705]) | st.integers(0, 300),
            max_size=12,
        )
    )
)
def test_decode_matches_sentencepiece(tokenizer, library, id_lists):
    assert tokenizer.decode_batch(
        pa.array(id_lists, pa.list_(pa.int32()))
    ).to_pylist() == list(map(library.decode, id_lists))


def test_long_word_merge_order_matches_sentencepiece(tokenizer, library):
    rng = random.Random(0)
    texts = [
        " " * 1001,
        "ab" * 700,
        "=" * 257,
        "-" * 256,
        "".join(rng.choices("aeinrst", k=5000)),
    ]
    assert tokenizer.encode_batch(
        pa.array(texts), framed=False
    ).to_pylist() == library.encode(texts)


def test_edge_case_round_trip_matches_sentencepiece(spark, tokenizer, library):
    expected = [
        library.encode(text or "", add_bos=True, add_eos=True)
        for text in EDGE_CASE_TEXTS
    ]
    assert evaluate_column(spark, EDGE_CASE_TEXTS, tokenizer.encode("text")) == expected
    assert evaluate_column(
        spark, EDGE_CASE_TEXTS, tokenizer.decode(tokenizer.encode("text"))
    ) == library.decode(expected)
    assert evaluate_column(spark, [], tokenizer.encode("text")) == []


def test_decode_skips_null_ids(tokenizer, library):
    id_lists = pa.array(
        [None, [None], [None, *library.encode("some text"), None]], pa.list_(pa.int32())
    )
    assert tokenizer.decode_batch(id_lists).to_pylist() == ["", "", "some text"]


def test_job_checksums_match_sentencepiece(spark, sample, library):
    expected = []
    for row in sample.records("documents"):
        ids = library.encode(row["text"] or "", add_bos=True, add_eos=True)
        expected.append(
            (
                row["doc_id"],
                len(ids),
                sha256_hex(np.array(ids, "<u4").tobytes()),
                sha256_hex(library.decode(ids)),
            )
        )
    assert_rows_equal(jobs.piece_round_trip(spark, str(sample)), expected)

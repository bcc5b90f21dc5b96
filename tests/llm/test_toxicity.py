"""Test fuzzy lexicon matching against a reference edit distance, and toxicity on held-out texts. Insults are synthetic."""

import random
import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from foldwise.llm import jobs
from foldwise.llm.levenshtein import LexiconTrie
from foldwise.llm.toxicity import MentionFinder, fit_toxicity_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    evaluate_column,
    documents,
    make_labels_df,
    generate_text,
)
from tests.support.tables import collect_to_pandas

TOXIC_TERMS = ["nincompoop", "dunce", "trottél"]


def edit_distance(left, right):
    prev_row, row = None, list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_prev_row, prev_row, row = prev_row, row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
            if (
                prev_prev_row
                and j
                and (left_char, right_char) == (right[j - 1], left[i - 2])
            ):
                row[-1] = min(row[-1], prev_prev_row[j - 1] + 1)
    return row[-1]


def max_edit_distance(word, term):
    max_length = max(len(word), len(term))
    is_obfuscated = len(word) == len(term) and all(
        char in (term_char, "0", "*") for char, term_char in zip(word, term)
    )
    return 0 if max_length < 4 else 2 if max_length >= 9 or is_obfuscated else 1


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("abé", min_size=1, max_size=11)),
    st.lists(st.text("abéx", min_size=1, max_size=13)),
)
def test_nearest_term_matches_reference_edit_distance(terms, words):
    trie = LexiconTrie(terms)
    words = [
        *words,
        *(term[1:] + "b" for term in terms),
        *(term[:3] + "x" + term[3:] for term in terms),
    ]
    words += [word[:2] + word[2:4][::-1] + word[4:] for word in [*terms, *words]]
    words += [word[:1] + "0" + word[2:3] + "*" + word[4:] for word in [*terms, *words]]
    for word, term_index, edits in zip(
        words, *trie.nearest(pa.array(words, pa.string()))
    ):
        candidates = [
            (edit_distance(word, term), i) for i, term in enumerate(trie.terms)
        ]
        candidates = [
            (distance, i)
            for distance, i in candidates
            if distance <= max_edit_distance(word, trie.terms[i])
        ]
        assert (
            (edits, term_index) == min(candidates) if candidates else term_index == -1
        )


def test_short_terms_match_with_two_obfuscated_characters_or_one_deletion():
    finder = MentionFinder(
        LexiconTrie(["idiot", "loser", "moron", "scum"]), max_edits=2, window=8
    )
    # These misspellings are synthetic test data.
    expected = {
        "m0r0n": "moron",
        "l0s3r": "loser",
        "id10t": "idiot",
        "id**t": "idiot",
        "m0r*n": "moron",
        "scm": "scum",
    }
    texts = [*expected, "melon", "m0ran", "10s3r", "2024", "sc"]
    actual = [
        [finder.trie.terms[hit["form"] // 2] for hit in hits]
        for hits in finder.find(pa.array(texts)).to_pylist()
    ]
    assert actual == [[expected[text]] if text in expected else [] for text in texts]
    assert finder.trie.nearest(pa.array(["m0r0n"]), max_edits=1)[0].tolist() == [-1]


def test_max_length_terms_match():
    term_indices, edits = LexiconTrie(["ab" * 30]).nearest(
        pa.array(["ab" * 31, "ab" * 29, "ab" * 32])
    )
    assert term_indices.tolist() == [0, 0, -1] and edits[:2].tolist() == [2, 2]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    labels = [int(i % 5 == 0) for i in range(400)]
    keywords = [
        rng.choice(TOXIC_TERMS if is_toxic else ["dance", "walk"])
        for is_toxic in labels
    ]
    texts = [
        f"{generate_text(rng, 30)} {keyword} {generate_text(rng, 30)}"
        for keyword in keywords
    ]
    docs_df = documents(spark, [*texts, None, "unlabelled"]).withColumns(
        {"label": F.lit(1), "word": F.lit("mine")}
    )
    return fit_toxicity_model(docs_df, make_labels_df(spark, [*labels, 0, None]))


def scores(spark, model, texts):
    return [
        result["score"] for result in evaluate_column(spark, texts, model.judge("text"))
    ]


def test_learns_lexicon_and_detects_misspellings(spark, model):
    assert model.finder.trie.terms == sorted(TOXIC_TERMS)
    abusive_texts = [
        "you DUNCE!",
        "what a dunc3",
        "n1ncomp0op",
        "TROTTÉL",
        "fine words " * 200_000 + "dunce",
    ]
    assert min(scores(spark, model, abusive_texts)) > 0.5
    assert max(scores(spark, model, ["shall we dance", *EDGE_CASE_TEXTS])) < 0.05


def test_distinguishes_quoted_terms_from_abuse(spark, model):
    quoted_texts = [
        'She said the word "dunce" is unkind.',
        "He wrote “what a nincompoop” on the wall.",
    ]
    abusive_texts = [
        '"Sorry" will not do, you dunce. "Really".',
        "You are a nincompoop.",
    ]
    assert (
        max(scores(spark, model, quoted_texts)) < 0.3
        and min(scores(spark, model, abusive_texts)) > 0.8
    )


def test_detects_transposed_and_masked_letters(spark, model):
    assert (
        min(
            scores(
                spark,
                model,
                ["you dnuce", "a du*ce", "nincopmoop", "ninc**poop", "dunce!Go away"],
            )
        )
        > 0.5
    )
    assert (
        max(
            scores(
                spark,
                model,
                ["du * ce", "du*", "ce", "price*count", "ann@mail.example"],
            )
        )
        < 0.05
    )


def test_unpaired_quote_marks_and_apostrophes_do_not_open_quotations(spark, model):
    quoted_texts = [
        'A 5" nail. The word "dunce" is old.',
        "Don't use 'dunce' here.",
        "Le mot « dunce ».",
        "Ein „Trottél“.",
    ]
    abusive_texts = [
        'A 5" nail, dunce, not a 6" one.',
        "Don't, dunce, it's mine.",
        "« Non » dunce « oui ».",
    ]
    assert (
        max(scores(spark, model, quoted_texts)) < 0.3
        and min(scores(spark, model, abusive_texts)) > 0.8
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(["dunce", "du", "ce", "*", '"', "'", " ", "you"])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_mentions_are_independent_of_other_texts_in_batch(texts):
    finder = MentionFinder(LexiconTrie(["dunce"]), max_edits=2, window=8)
    assert finder.find(pa.array(texts)).to_pylist() == [
        finder.find(pa.array([text]))[0].as_py() for text in texts
    ]


def test_explicit_terms_work_without_training_data(spark):
    model = fit_toxicity_model(
        documents(spark, []), make_labels_df(spark, []), terms=["Dunce"]
    )
    assert [
        score > 0.5
        for score in scores(spark, model, ["a dunce", "a dunse", "a door", None])
    ] == [1, 1, 0, 0]
    empty_model = fit_toxicity_model(documents(spark, []), make_labels_df(spark, []))
    assert (
        scores(spark, empty_model, ["a dunce"])[0] < 0.5
        and scores(spark, empty_model, []) == []
    )


def test_job_detects_held_out_toxic_documents(spark, sample):
    result = collect_to_pandas(jobs.toxicity_scores(spark, str(sample)))
    assert (
        len(result) == len(sample.arrow("documents"))
        and result.score.between(0, 1).all()
    )
    assert result.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in result.doc_id
    ]
    assert (result.predicted == (result.score >= 0.5)).all()
    holdout = result[result.held_out].merge(sample.frame("labels").dropna())
    assert (
        holdout.predicted[holdout.toxic == 1].mean() > 0.5
        and holdout.predicted[holdout.toxic == 0].mean() < 0.05
    )

"""Test the window network against its mathematical definition, and pseudo-likelihood scoring on held-out texts."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from foldwise.llm import jobs, pseudo_likelihood
from foldwise.llm.arrays import hash_to_buckets
from foldwise.llm.pseudo_likelihood import (
    NUM_HASH_BUCKETS,
    NUM_FREQUENT_TOKENS,
    fit_masked_model,
)
from foldwise.llm.window_network import (
    PAD_ID,
    NUM_PARAMETERS,
    VOCAB_SIZE,
    WindowNetwork,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support.tables import collect_to_pandas


def generate_word_pairs(rng, num_pairs):
    """Generate pairs where the left word is predictable only from the next word, and the right from the previous."""
    return " ".join(f"left{i} right{i}" for i in rng.choices(range(30), k=num_pairs))


def score_texts(spark, model, texts):
    scores = model.score(documents(spark, texts).select("doc_id", "text")).toArrow()
    return scores.sort_by("doc_id").drop_columns("doc_id").to_pylist()


def get_token_class(token):
    return hash_to_buckets(pa.array([token]), NUM_HASH_BUCKETS)[0]


@pytest.fixture
def network():
    return WindowNetwork(np.random.default_rng(0).normal(0, 0.3, NUM_PARAMETERS))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    docs_df = documents(
        spark, [None, "", *(generate_word_pairs(rng, 200) for _ in range(200))]
    )
    return fit_masked_model(docs_df.withColumn("token", F.lit("mine")), batch_rows=128)


@pytest.fixture(scope="module")
def wordy_model(spark):
    texts = [f"word{i} " * (1 + i % 7) for i in range(2 * NUM_FREQUENT_TOKENS)]
    return fit_masked_model(documents(spark, [*texts, "long" * 10]), passes=0)


def test_vocabulary_probabilities_sum_to_one(network):
    windows = np.tile([PAD_ID, 5, 700, 3], (VOCAB_SIZE, 1))
    assert np.exp(
        network.log_chances(windows, np.arange(VOCAB_SIZE))
    ).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    batch = rng.integers(VOCAB_SIZE + 1, size=(200, 4)), np.sort(
        rng.integers(VOCAB_SIZE, size=200)
    )
    for step in rng.normal(0, 1e-6, (5, NUM_PARAMETERS)):
        lower, upper = (
            WindowNetwork(network.values + sign * step).log_chances(*batch).mean()
            for sign in (-1, 1)
        )
        assert (lower - upper) / 2 == pytest.approx(
            network.gradient(*batch) @ step, rel=1e-4
        )


def test_reused_gradient_buffer_is_fully_overwritten(network):
    rng = np.random.default_rng(2)
    grad_buffer = WindowNetwork(np.full(NUM_PARAMETERS, np.nan))
    for batch_size in (500, 3):
        batch = rng.integers(VOCAB_SIZE + 1, size=(batch_size, 4)), np.sort(
            rng.integers(VOCAB_SIZE, size=batch_size)
        )
        assert network.gradient(*batch, grad_buffer) is grad_buffer.values
        assert np.array_equal(
            grad_buffer.values,
            network.gradient(*batch, WindowNetwork(np.zeros(NUM_PARAMETERS))),
        )


def test_partition_vectors_are_summed_without_truncation(spark):
    vector = np.concatenate([np.arange(-5.0, 5), np.zeros(40), [7]])
    actual = pseudo_likelihood._summed(
        spark.range(3, numPartitions=3), lambda batches: vector * len([*batches]), 51
    )
    np.testing.assert_array_equal(actual, 3 * vector)


def test_predicts_tokens_from_bidirectional_context(spark, model):
    rng = random.Random(1)
    natural = generate_word_pairs(rng, 300)
    shuffled = " ".join(rng.sample(natural.split(), 600))
    natural, shuffled = (
        row["pseudo_perplexity"]
        for row in score_texts(spark, model, [natural, shuffled])
    )
    # With one-sided context, half the words would have 30 equally likely values, giving a perplexity of sqrt(30).
    assert natural < 1.5 and shuffled > 60


def test_log_likelihood_is_summed_over_all_tokens(spark, model):
    texts = ["Left1 right1, unknown left2", "right7", "é?! left3"]
    network = WindowNetwork(model.values)
    vocab = {
        token: token_id for token_id, token in enumerate(model.commonest.to_pylist())
    }
    for text, actual in zip(texts, score_texts(spark, model, texts)):
        tokens, total = re.findall(r"\w+|[^\w\s]+", text.lower()), 0
        padded_ids = np.pad(
            [
                vocab.get(token, NUM_FREQUENT_TOKENS + get_token_class(token))
                for token in tokens
            ],
            2,
            constant_values=PAD_ID,
        )
        for i, token in enumerate(tokens):
            total += network.log_chances(
                padded_ids[None, i + np.array([0, 1, 3, 4])], padded_ids[[i + 2]]
            )[0]
            oov_bytes = b"" if token in vocab else f" {token} ".encode()
            total += sum(
                model.spelling[256 * byte + next_byte]
                for byte, next_byte in zip(oov_bytes, oov_bytes[1:])
            )
        assert (actual["n_tokens"], actual["log_likelihood"]) == (
            len(tokens),
            pytest.approx(total, abs=1e-3),
        )


def test_corpus_words_are_scored_by_unigram_count(spark):
    counts = {f"word{i}": 1 + i % 7 for i in range(3 * NUM_FREQUENT_TOKENS)}
    model = fit_masked_model(
        documents(spark, [f"{word} " * n for word, n in counts.items()]), passes=0
    )
    buckets = {
        word: get_token_class(word)
        for word in counts.keys() - set(model.commonest.to_pylist())
    }
    bucket_totals = Counter(
        bucket for word, bucket in buckets.items() for _ in range(counts[word])
    )
    singleton_counts = Counter(
        bucket for word, bucket in buckets.items() if counts[word] == 1
    )
    seen_mass = {
        word: bucket_totals[bucket]
        / (bucket_totals[bucket] + singleton_counts[bucket] + 1)
        for word, bucket in buckets.items()
    }
    expected = np.array(
        [n * seen_mass.get(word, 1) for word, n in counts.items()]
    ) / sum(counts.values())
    *log_probs, unseen_log_prob = (
        row["log_likelihood"] / 2
        for row in score_texts(spark, model, [f"{w} {w}" for w in [*counts, "word"]])
    )
    np.testing.assert_allclose(np.exp(log_probs), expected, rtol=5e-3)
    assert -np.inf < unseen_log_prob < min(log_probs)


def test_only_tokens_without_cached_counts_are_joined(spark, wordy_model, monkeypatch):
    staged_dfs = []
    original_staged = pseudo_likelihood.staged
    monkeypatch.setattr(
        pseudo_likelihood,
        "staged",
        lambda df: staged_dfs.append(original_staged(df)) or staged_dfs[-1],
    )
    words = [
        *(f"word{i}" for i in range(2 * NUM_FREQUENT_TOKENS)),
        "long" * 10,
        "novel",
    ]
    assert score_texts(spark, wordy_model, [" ".join(words)])[0]["n_tokens"] == len(
        words
    )
    (part_col,) = (name for name in staged_dfs[0].columns if name.endswith("_part"))
    assert (
        sorted(staged_dfs[0].select(f"{part_col}.classed.token").first()[0])
        == words[-2:]
    )


@pytest.mark.parametrize("limit", [0, 6000])
def test_scores_are_independent_of_count_cache_size(
    spark, wordy_model, monkeypatch, limit
):
    texts = [
        " ".join(f"word{i} novel" for i in range(start, 2 * NUM_FREQUENT_TOKENS, 50))
        for start in range(50)
    ]
    expected = [row["log_likelihood"] for row in score_texts(spark, wordy_model, texts)]
    monkeypatch.setattr(pseudo_likelihood, "_HELD_TOKENS", limit)
    assert (
        0.8 * limit
        <= len(pseudo_likelihood._HeldCounts.of(wordy_model.counts).tokens)
        <= limit
    )
    assert [
        row["log_likelihood"] for row in score_texts(spark, wordy_model, texts)
    ] == pytest.approx(expected, rel=1e-12)


def test_tokens_with_colliding_hashes_do_not_share_counts(spark, monkeypatch):
    monkeypatch.setattr(
        pseudo_likelihood, "_hashes", lambda tokens: np.zeros(len(tokens), np.int64)
    )
    cached_counts = pseudo_likelihood._HeldCounts.of(
        spark.createDataFrame([("one", 3), ("two", 5)], "token string, n bigint")
    )
    assert cached_counts.look_up(pa.array(["one", "two", "three"])).tolist() in (
        [3, 0, 0],
        [0, 5, 0],
    )


def test_rows_with_duplicate_or_null_ids_are_scored_independently(spark, model):
    texts = ["left1 novel", "other new words", "left1 novel", "more"]
    rows = model.score(
        documents(spark, texts, [1, 1, None, None]).withColumn("counted", F.lit("mine"))
    ).collect()
    expected = sorted(row["log_likelihood"] for row in score_texts(spark, model, texts))
    assert sorted(row.log_likelihood for row in rows) == pytest.approx(expected)
    assert {row.counted for row in rows} == {"mine"}


def test_edge_case_texts_are_scored_without_truncation(spark, model):
    scores = score_texts(spark, model, EDGE_CASE_TEXTS)
    assert (
        scores[:3]
        == [{"n_tokens": 0, "log_likelihood": 0, "pseudo_perplexity": None}] * 3
    )
    assert all(
        -np.inf < row["log_likelihood"] < 0 and np.isfinite(row["pseudo_perplexity"])
        for row in scores[3:]
    )
    assert (
        scores[10] == pytest.approx(scores[11]) and scores[-1]["n_tokens"] == 7 * 50_000
    )


def test_empty_corpus_produces_usable_model(spark):
    model = fit_masked_model(documents(spark, []), passes=1)
    assert (
        score_texts(spark, model, []) == []
        and score_texts(spark, model, ["two words"])[0]["n_tokens"] == 2
    )


def test_job_trains_on_all_tokens(spark, blank, monkeypatch):
    sums = []
    original_summed = pseudo_likelihood._summed
    monkeypatch.setattr(
        pseudo_likelihood,
        "_summed",
        lambda *args: sums.append(original_summed(*args)) or sums[-1],
    )
    texts = [generate_word_pairs(random.Random(seed), 50) for seed in range(20)]
    blank.write("documents", pa.table({"doc_id": range(20), "text": texts}))
    jobs.pseudo_likelihood_scores(spark, str(blank))
    assert (
        sum(vector[-1] for vector in sums if len(vector) == NUM_PARAMETERS + 1)
        == 20 * 100
    )


def test_job_scores_all_documents(spark, sample):
    scores = collect_to_pandas(
        jobs.pseudo_likelihood_scores(spark, str(sample)), "doc_id"
    )
    assert scores.doc_id.tolist() == sorted(sample.frame("documents").doc_id)
    non_empty = scores[scores.n_tokens > 0]
    np.testing.assert_allclose(
        non_empty.pseudo_perplexity,
        np.exp(-non_empty.log_likelihood / non_empty.n_tokens),
    )

"""Test the factorisation machine against its definition, and quality scoring on held-out texts.

The low-quality texts are synthetic.
"""

import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwise.llm import jobs
from foldwise.llm.quality import FactorisationMachine, fit_quality_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    evaluate_column,
    documents,
    make_labels_df,
    generate_text,
)
from tests.support.tables import collect_to_pandas

CSR_ROWS = (
    np.array([0, 2, 3, 1, 2]),
    np.array([0.5, -1.0, 2.0, 1.5, 0.25]),
    np.array([0, 3, 5]),
)


@pytest.fixture
def machine():
    return FactorisationMachine(
        *(np.random.default_rng(0).normal(0, 0.5, shape) for shape in (1, 4, (4, 3)))
    )


def test_logits_match_explicit_pairwise_interactions(machine):
    entries, expected = list(zip(*CSR_ROWS[:2])), []
    for row in (entries[:3], entries[3:]):
        interactions = sum(
            machine.factors[i] @ machine.factors[j] * x * y
            for (i, x), (j, y) in combinations(row, 2)
        )
        expected.append(
            machine.bias[0] + sum(machine.weights[i] * x for i, x in row) + interactions
        )
    np.testing.assert_allclose(machine.logits(*CSR_ROWS)[0], expected)


def test_gradients_match_finite_differences(machine):
    def compute_loss():
        return np.logaddexp(0, machine.logits(*CSR_ROWS)[0] * [-1, 1]).mean()

    gradients = machine.gradients(*CSR_ROWS, np.array([1, 0]))
    base_loss = compute_loss()
    for params, gradient in zip(
        (machine.bias, machine.weights, machine.factors), gradients
    ):
        for i in range(params.size):
            params.flat[i] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                np.ravel(gradient)[i], abs=1e-5
            )
            params.flat[i] -= 1e-7


def test_learns_word_metadata_interactions(spark):
    """The label is the XOR of the word and the metadata, so a linear model cannot learn it."""
    docs_df = documents(spark, ["apple" if i % 2 else "grape" for i in range(200)])
    docs_df = docs_df.withColumn("shelf", F.expr("doc_id div 2 % 2"))
    labels = [i % 2 ^ i // 2 % 2 for i in range(200)]
    score_col = fit_quality_model(
        docs_df, make_labels_df(spark, labels), ["shelf"]
    ).score("text", ["shelf"])
    assert (
        collect_to_pandas(
            docs_df.select("doc_id", score_col.alias("score")), "doc_id"
        ).score
        > 0.5
    ).tolist() == labels


def test_rejects_low_quality_texts_and_scores_edge_cases(spark):
    rng = random.Random(0)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " ### "),
        lambda text: text[:20] * 30,
    ]
    labels = [int(i % 4 > 0) for i in range(400)]
    texts = [generate_text(rng, rng.randint(20, 200)) for _ in labels]
    texts = [
        text if is_clean else rng.choice(corruptions)(text)
        for text, is_clean in zip(texts, labels)
    ]
    docs_df = documents(spark, [*texts[:300], None, "x"]).withColumns(
        {"label": F.lit(0), "row": F.lit("mine")}
    )
    model = fit_quality_model(
        docs_df.union(docs_df),
        make_labels_df(spark, [*labels[:300], 0, None]),
        ["source"],
    )
    score_col = model.score("text", ["source"])
    assert [
        score >= 0.7 for score in evaluate_column(spark, texts[300:], score_col)
    ] == labels[300:]
    edge_scores = evaluate_column(spark, EDGE_CASE_TEXTS, score_col)
    assert (
        edge_scores[:3] == [0, 0, 0]
        and all(0 <= score <= 1 for score in edge_scores)
        and edge_scores[10] == edge_scores[11]
    )


def test_rejects_only_blank_texts_without_training_data(spark):
    score_col = fit_quality_model(
        documents(spark, []), make_labels_df(spark, [])
    ).score("text")
    assert evaluate_column(spark, ["any text", " ", None], score_col) == pytest.approx(
        [1, 0, 0], abs=1e-3
    )
    assert evaluate_column(spark, [], score_col) == []


def test_job_is_accurate_on_held_out_documents(spark, sample):
    scores = collect_to_pandas(jobs.quality_scores(spark, str(sample)))
    assert (
        len(scores) == len(sample.arrow("documents"))
        and (scores.predicted == (scores.score >= 0.7)).all()
    )
    assert scores.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scores.doc_id
    ]
    held_out = scores[scores.held_out].merge(sample.frame("labels").dropna())
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.9

"""Test metrics and prediction helpers on examples small enough to verify by hand."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwise.functions.losses import (
    accuracy,
    brier_score,
    dice_coefficient,
    log_loss,
    multiclass_log_loss,
)
from foldwise.functions.numeric import clip
from foldwise.functions.vectors import argmax, softmax
from foldwise.operators.metrics import (
    best_index,
    classification_report,
    roc_curve,
    binary_classification_metrics,
)
from foldwise.runtime import create_local_df
from tests.support.brute_tabular import auc
from tests.support.tables import assert_rows_equal


def scores(spark, labels, values):
    return create_local_df(
        spark,
        [("m", *pair) for pair in zip(labels, values)],
        "model string, label int, score double",
    )


@pytest.mark.parametrize(
    ("labels", "chances", "expected"),
    [
        ([0, 0, 1, 1], [0.1, 0.2, 0.7, 0.99], 0.173807),
        ([1], [0.0], 34.538776),
        ([0], [1.0], 34.539576),
    ],
)
def test_log_loss(spark, labels, chances, expected):
    assert_rows_equal(
        scores(spark, labels, chances).agg(log_loss("label", "score")),
        [(expected,)],
        atol=1e-6,
    )


def test_multiclass_log_loss_renormalises(spark):
    df = create_local_df(
        spark,
        [(0, [0.2, 0.2, 0.4]), (2, [0.0, 0.5, 0.5])],
        "label int, chances array<double>",
    )
    assert_rows_equal(
        df.agg(multiclass_log_loss("label", "chances")),
        [(-np.log([0.25, 0.5]).mean(),)],
    )


def test_brier_score_with_any_positive_label(spark):
    df = scores(spark, [0, 1, 1, 0], [0.1, 0.9, 0.8, 0.4])
    result_df = df.agg(
        brier_score("label", "score"),
        brier_score("label", 1 - F.col("score"), 0),
        brier_score(F.expr("if(label = 1, 'yes', 'no')"), "score", "yes"),
        accuracy("label", F.expr("int(score > 0.3)")),
    )
    assert list(result_df.first()) == pytest.approx([0.055, 0.055, 0.055, 0.75])


def test_roc_curve_and_auc(spark):
    df = scores(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])
    expected_points = [
        (0.8, 0.0, 0.5),
        (0.4, 0.5, 0.5),
        (0.35, 0.5, 1.0),
        (0.1, 1.0, 1.0),
    ]
    assert_rows_equal(
        roc_curve(df, ["model"]).select("threshold", "fpr", "tpr"), expected_points
    )
    assert binary_classification_metrics(df, ["model"]).first().auc == 0.75


def test_auc_of_one_model_over_many_partitions(spark, many_partitions):
    rng = np.random.default_rng(1)
    probabilities = rng.random(3000).round(2)
    labels = (rng.random(3000) < probabilities).astype(int)
    metrics = binary_classification_metrics(
        scores(spark, labels, probabilities), ["model"]
    ).first()
    assert metrics.auc == pytest.approx(auc(labels, probabilities), rel=1e-12)


def test_classification_report(spark):
    outcomes = [(0, 0)] * 141 + [(0, 1)] * 21 + [(1, 0)] * 41 + [(1, 1)] * 51
    df = create_local_df(spark, outcomes, "label int, prediction int")
    report = classification_report(df, {0: "no", 1: "yes", 2: "never"})
    expected = [
        ("no", 0.77, 0.87, 0.82, 162),
        ("yes", 0.71, 0.55, 0.62, 92),
        ("total", 0.75, 0.76, 0.75, 254),
    ]
    assert_rows_equal(report, [*expected, ("never", 0.0, 0.0, 0.0, 0)], atol=0.005)


def test_dice_coefficient_of_empty_and_disjoint_masks():
    assert dice_coefficient(0, 0, 0) == 1 and dice_coefficient(
        0, 4, 4
    ) == pytest.approx(1 / 9)


def test_best_index_returns_first_on_ties():
    assert best_index([None, 0.7, 0.2, 0.7]) == 1
    assert best_index([0.7, 0.2, 0.2], lowest=True) == 1
    assert best_index([None]) is None


def test_softmax_argmax_and_clip_edge_cases(spark):
    df = create_local_df(
        spark, [([1e308, -1e308, 1e308], None)], "scores array<double>, missing double"
    )
    softmax_cols = softmax("scores", 3), softmax("scores", 3, negate=True)
    result_df = df.select(*softmax_cols, argmax("scores"), clip("missing", 0, 1))
    assert list(result_df.first()) == [[0.5, 0.0, 0.5], [0.0, 1.0, 0.0], 0, None]

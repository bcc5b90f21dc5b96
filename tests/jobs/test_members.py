"""Test score calibration against in-memory reference models, and sketch estimates against exact values."""

import numpy as np
import pytest

from foldwise import jobs
from tests.support import brute_tabular as brute
from tests.support.tables import assert_rows_equal, collect_to_pandas


def scores_by_model(tables):
    """Return (model name, valid scores, labelled valid scores) for each model."""
    scores = (
        tables.frame("member_scores")
        .drop_duplicates(["row_id", "model_name"])
        .query("0 <= probability <= 1")
    )
    joined = scores.merge(
        tables.frame("training_rows")[["row_id", "target"]], how="left"
    )
    return [
        (name, rows, rows[rows.target.isin([0, 1])])
        for name, rows in joined.groupby("model_name")
    ]


def expected_calibrated_rows(tables, fit_calibrator) -> list[tuple]:
    expected = []
    for name, rows, labelled in scores_by_model(tables):
        calibrate = fit_calibrator(
            labelled.probability.to_numpy(), labelled.target.to_numpy(int)
        )
        probabilities = (
            calibrate(rows.probability.to_numpy()) if calibrate else rows.probability
        )
        expected += [
            (key, name, calibrate is not None, probability)
            for key, probability in zip(rows.row_id, probabilities)
        ]
    return expected


def test_sigmoid_calibration_reports_uncalibrated_models(spark, tables, output):
    expected = expected_calibrated_rows(tables, brute.fit_platt)
    assert_rows_equal(jobs.sigmoid_calibration(spark, tables, output), expected)
    uncalibrated_df = spark.read.csv(
        str(output / "uncalibrated_models"), header=True
    ).fillna("")
    assert_rows_equal(
        uncalibrated_df,
        list({(name,) for _, name, is_calibrated, _ in expected if not is_calibrated}),
    )


def test_isotonic_calibration(spark, tables, many_partitions):
    assert_rows_equal(
        jobs.isotonic_calibration(spark, tables),
        expected_calibrated_rows(tables, brute.fit_isotonic),
    )


def test_member_auc_approx(spark, tables):
    expected = []
    for name, _, rows in scores_by_model(tables):
        positives = sum(rows.target == 1)
        negatives = sum(rows.target == 0)
        exact_auc = (
            brute.auc(rows.target, rows.probability)
            if positives and negatives
            else None
        )
        expected += [(name, positives, negatives, exact_auc)] if len(rows) else []
    assert_rows_equal(jobs.member_auc_approx(spark, tables), expected, atol=0.003)


def test_robust_scaler_approx(spark, tables):
    rows = tables.frame("training_rows")
    result = jobs.robust_scaler_approx(spark, tables).collect()
    assert [row.feature for row in result] == brute.FEATURES
    for name, count, *estimates, scale in result:
        values = rows[name][np.isfinite(rows[name])]
        assert count == len(values) and scale == (estimates[2] - estimates[0] or 1)
        for quantile, estimate in zip((0.25, 0.5, 0.75), estimates):
            assert sum(values < estimate) <= (quantile + 0.001) * count + 1
            assert sum(values <= estimate) >= (quantile - 0.001) * count - 1


def test_question_counts_approx_ignores_duplicates_and_row_order(spark, tables, blank):
    pairs = tables.records("question_pairs")
    result = collect_to_pandas(jobs.question_counts_approx(spark, tables), "side")
    first_ids, second_ids = (
        [pair[name] for pair in pairs if pair[name] is not None]
        for name in ("qid1", "qid2")
    )
    ids_by_side = [first_ids + second_ids, first_ids, second_ids]
    assert result.n_occurrences.tolist() == [len(ids) for ids in ids_by_side]
    assert result.approx_questions.tolist() == pytest.approx(
        [len(set(ids)) for ids in ids_by_side], rel=0.02, abs=2
    )
    blank.write("question_pairs", pairs[::-1] + pairs[::2])
    result_with_duplicates = collect_to_pandas(
        jobs.question_counts_approx(spark, blank), "side"
    )
    assert result_with_duplicates.approx_questions.equals(result.approx_questions)


def test_hard_vote_raises_when_probabilities_requested(spark, odd):
    with pytest.raises(ValueError, match="no probabilities"):
        jobs.hard_vote(spark, odd, probabilities=True)

"""Test the multiclass classification jobs on two-dimensional points."""

import numpy as np
import pytest

from foldwise import jobs
from tests.support import brute_tabular as brute
from tests.support.tables import assert_rows_equal, collect_to_pandas


def points(tables) -> tuple[np.ndarray, np.ndarray]:
    rows = tables.frame("class_points").sort_values("point_id")
    rows = rows[brute.is_complete(rows, ["x1", "x2"]) & rows.label.notna()]
    return rows[["x1", "x2"]].to_numpy(), rows.label.to_numpy(str)


def test_decision_regions(spark, tables):
    (x, labels), result = points(tables), collect_to_pandas(
        jobs.decision_regions(spark, tables), "i", "j"
    )
    origin = x.min(axis=0) - 1
    step = (np.ptp(x, axis=0) + 2) / 99
    grid = origin + np.indices((100, 100)).reshape(2, -1).T * step
    np.testing.assert_allclose(result[["x1", "x2"]], grid, atol=1e-12)
    assert (
        result.knn_label.tolist()
        == labels[brute.nearest(x, grid, 1, decimals=12)[:, 0]].tolist()
    )
    assert (
        result.bayes_label.tolist()
        == np.unique(labels)[
            brute.fit_naive_bayes(x, labels)(grid).argmax(axis=1)
        ].tolist()
    )
    cell_indices = np.rint((x - origin) / step).astype(int) @ [100, 1]
    assert (
        np.mean(result.forest_label[cell_indices] == labels) >= 0.8
        and np.mean(result.stack_label[cell_indices] == labels) >= 0.8
    )


def test_linear_svc_margins_minimise_squared_hinge_loss(spark, tables):
    (x, labels), result = points(tables), collect_to_pandas(
        jobs.linear_svc_margins(spark, tables), "point_id", "label"
    )
    assert np.mean(result.label[result.is_predicted] == labels[1::2]) >= 0.88
    margins = result.margin.to_numpy().reshape(-1, 3)
    design_matrix = np.c_[x, np.ones(len(x))]
    for name, sign in (("softmax", 1), ("negated_softmax", -1)):
        exp_margins = np.exp(sign * margins)
        np.testing.assert_allclose(
            result[name], (exp_margins / exp_margins.sum(axis=1, keepdims=True)).ravel()
        )
    for label, weights in zip(
        np.unique(labels), np.linalg.lstsq(design_matrix[1::2], margins)[0].T
    ):
        y_signed = np.where(labels[::2] == label, 1, -1)
        neg_gradient = (
            2
            * (y_signed * np.maximum(1 - y_signed * (design_matrix[::2] @ weights), 0))
            @ design_matrix[::2]
        )
        assert neg_gradient == pytest.approx([*weights[:2], 0], abs=1e-4)


def test_multiclass_calibration_check(spark, sample, output):
    result = collect_to_pandas(jobs.multiclass_calibration_check(spark, sample, output))
    assert len(result) == 6 and set(result.n_test) == {len(points(sample)[1]) // 2}
    calibrated = result.query("method != 'none'")
    assert (
        calibrated.log_loss.between(0.1, 0.9).all()
        and calibrated.query("base == 'svc'").improved.all()
    )
    assert (output / "calibration_check.txt").read_text().count("NOT IMPROVED") == (
        ~calibrated.improved
    ).sum()


def test_calibration_check_handles_rare_and_unseen_classes(spark, odd, blank):
    rare_class_rows = [
        (-2, 9.0, 9.0, "only in training"),
        (-1, -9.0, -9.0, "only in testing"),
    ]
    blank.write("class_points", rare_class_rows + odd.records("class_points"))
    result = collect_to_pandas(jobs.multiclass_calibration_check(spark, blank))
    assert len(result) == 6 and np.isfinite(result.log_loss).all()
    assert (result.query("method == 'sigmoid'").log_loss < 1.5).all()


def test_multiclass_vote(spark, tables):
    (x, labels), result = points(tables), collect_to_pandas(
        jobs.multiclass_vote(spark, tables), "point_id"
    )
    classes = np.unique(labels)
    assert (
        result.bayes_label.tolist()
        == classes[
            brute.fit_naive_bayes(x[::2], labels[::2])(x[1::2]).argmax(axis=1)
        ].tolist()
    )
    one_vs_rest_scores = [
        brute.fit_logistic(x[::2], labels[::2] == label)(x[1::2]) for label in classes
    ]
    assert (
        result.logistic_label.tolist()
        == classes[np.argmax(one_vs_rest_scores, axis=0)].tolist()
    )
    votes = result[["logistic_label", "logistic_label", "forest_label", "bayes_label"]]
    assert result.hard_label.tolist() == [
        max(classes, key=row_votes.count) for row_votes in votes.values.tolist()
    ]
    assert np.mean(result.soft_label == result.label) >= 0.88


def test_one_against_rest_report(spark, tables):
    (x, labels), expected = points(tables), []
    for label, scores in zip(
        np.unique(labels),
        brute.fit_naive_bayes(x[::2], labels[::2])(x[1::2]).round(6).T,
    ):
        is_positive = labels[1::2] == label
        metrics = brute.auc(is_positive, scores), np.mean((scores - is_positive) ** 2)
        for threshold in np.unique(scores):
            tp, fp = (
                np.sum(scores[mask] >= threshold)
                for mask in (is_positive, ~is_positive)
            )
            expected.append(
                (
                    label,
                    threshold,
                    tp,
                    fp,
                    tp / is_positive.sum(),
                    fp / (~is_positive).sum(),
                    *metrics,
                )
            )
    assert_rows_equal(jobs.one_against_rest_report(spark, tables), expected)


def make_multiclass_points(tables, n_classes: int, cluster_size: int):
    """Write one tight cluster per class, arranged on a circle so each is linearly separable from the rest."""
    angles = np.repeat(np.arange(n_classes), cluster_size) * 2 * np.pi / n_classes
    x = n_classes * np.c_[np.cos(angles), np.sin(angles)] + np.random.default_rng(
        0
    ).normal(0, 0.05, (len(angles), 2))
    return tables.write(
        "class_points",
        [
            (key, *point, f"class {key // cluster_size:04}")
            for key, point in enumerate(x)
        ],
    )


def test_margins_and_votes_with_1200_classes(spark, blank):
    margins_df = jobs.linear_svc_margins(spark, make_multiclass_points(blank, 1200, 2))
    sums = collect_to_pandas(
        margins_df.groupBy("point_id").sum("softmax", "negated_softmax")
    ).set_index("point_id")
    np.testing.assert_allclose(sums, np.ones((1200, 2)))
    votes = collect_to_pandas(jobs.multiclass_vote(spark, blank))
    assert len(votes) == 1200 and (votes.bayes_label == votes.label).all()


def test_regions_and_calibration_with_150_classes(spark, blank):
    regions = collect_to_pandas(
        jobs.decision_regions(spark, make_multiclass_points(blank, 150, 12), steps=30)
    )
    assert (
        regions.knn_label.nunique() > 100
        and np.mean(regions.stack_label == regions.knn_label) > 0.5
    )
    calibration_report = collect_to_pandas(
        jobs.multiclass_calibration_check(spark, blank)
    )
    assert (
        len(calibration_report) == 6 and np.isfinite(calibration_report.log_loss).all()
    )

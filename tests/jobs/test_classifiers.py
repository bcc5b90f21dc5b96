"""Test the single-classifier jobs against exact in-memory reference models."""

import json
import math

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from foldwise import jobs
from tests.support import brute_tabular as brute
from tests.support.brute_tabular import (
    fit_logistic,
    shuffle_rows,
    read_valid_training_rows,
    split_features_labels,
)
from tests.support.tables import assert_rows_equal, collect_to_pandas, read_csv_folder

PENALTIES = (0.001, 0.01, 0.1, 1.0, 10.0, 100.0, 1000.0)
FIT_TOLERANCE = {"rtol": 1e-7, "atol": 1e-8}


def split_holdout(tables, seed: int, size_fn) -> tuple:
    """Return (x_train, y_train, x_holdout, y_holdout), holding out the first `size_fn(n)` shuffled rows."""
    rows = shuffle_rows(read_valid_training_rows(tables), seed)
    return *split_features_labels(rows[size_fn(len(rows)) :]), *split_features_labels(
        rows[: size_fn(len(rows))]
    )


def test_logistic_submission(spark, tables, output):
    ids, features, unscored_ids = brute.scoring(tables)
    probabilities = fit_logistic(
        *split_features_labels(read_valid_training_rows(tables))
    )(features)
    expected = [*zip(ids, probabilities), *((key, None) for key in unscored_ids)]
    assert_rows_equal(
        jobs.logistic_submission(spark, tables, output), expected, **FIT_TOLERANCE
    )
    submission = read_csv_folder(output / "submission").sort_values("t_id")
    assert (
        list(submission) == ["t_id", "probability"] and submission.t_id.tolist() == ids
    )
    rejected_count = (
        len(tables.arrow("training_rows"))
        - len(read_valid_training_rows(tables))
        + len(unscored_ids)
    )
    assert len(pq.read_table(output / "quarantine")) == rejected_count


def test_tuned_submission_matches_reference_fit_and_preserves_other_versions(
    spark, odd, output
):
    (output / "v1").mkdir(parents=True)
    (output / "v1" / "kept").touch()
    result = collect_to_pandas(
        jobs.tuned_submission(spark, odd, output, version="2"), "t_id"
    )
    (scaler_name, c, class_weight), (x, y) = result[
        ["scaler", "c", "class_weight"]
    ].iloc[0], split_features_labels(read_valid_training_rows(odd))
    scale = brute.scaler(scaler_name, x)
    expected = fit_logistic(scale(x), y, c, class_weight == "balanced")(
        scale(brute.scoring(odd)[1])
    )
    assert result.probability.dropna().to_numpy() == pytest.approx(expected, abs=1e-7)
    assert (output / "v1" / "kept").exists()
    row_counts = [
        len(read_csv_folder(output / "v2" / name))
        for name in ("submission", "scaler_scores", "grid_results")
    ]
    assert row_counts == [len(expected), 8, 42]
    with pytest.raises(ValueError, match="version"):
        jobs.tuned_submission(spark, odd, output, version="/../x")


def test_pca_logistic(spark, tables):
    (x, y), (ids, features, unscored_ids) = split_features_labels(
        read_valid_training_rows(tables)
    ), brute.scoring(tables)
    components = np.linalg.svd(x - x.mean(axis=0), full_matrices=False).Vh[:5]
    components = np.array(
        [
            component * np.sign(component[abs(component).argmax()])
            for component in components
        ]
    )
    projected = (features - x.mean(axis=0)) @ components.T
    probabilities = fit_logistic((x - x.mean(axis=0)) @ components.T, y)(projected)
    expected = [
        *zip(ids, *projected.T, probabilities),
        *((key, *[None] * 6) for key in unscored_ids),
    ]
    assert_rows_equal(jobs.pca_logistic(spark, tables), expected, **FIT_TOLERANCE)


def test_cross_validated_calibration(spark, tables):
    (x, y), (ids, features, _) = split_features_labels(
        read_valid_training_rows(tables)
    ), brute.scoring(tables)
    calibrated = []
    for in_fold in (brute.assign_stratified_folds(y, 3) == fold for fold in range(3)):
        model = brute.fit_naive_bayes(x[~in_fold], y[~in_fold])
        calibration_scores, test_scores = model(x[in_fold])[:, 1], model(features)[:, 1]
        calibrated.append(
            [
                fit(calibration_scores, y[in_fold])(test_scores)
                for fit in (brute.fit_platt, brute.fit_isotonic)
            ]
        )
    assert_rows_equal(
        jobs.cross_validated_calibration(spark, tables),
        list(zip(ids, *np.mean(calibrated, axis=0))),
    )


def test_nb_combiner(spark, sample):
    result = collect_to_pandas(jobs.nb_combiner(spark, sample), "t_id")
    rows = sample.frame("scoring_rows").sort_values("t_id")
    assert (
        result.n_imputed.tolist()
        == (~np.isfinite(rows[brute.FEATURES])).sum(axis=1).tolist()
    )
    assert result.probability.between(0, 1).all()
    x, y = split_features_labels(read_valid_training_rows(sample))
    baseline_scores = pd.Series(
        brute.fit_naive_bayes(x, y)(brute.scoring(sample)[1])[:, 1]
    )
    assert (
        np.corrcoef(
            result.query("n_imputed == 0").probability.rank(), baseline_scores.rank()
        )[0, 1]
        > 0.9
    )
    assert result.probability.mean() == pytest.approx(y.mean(), abs=0.07)


def test_nearest_neighbours_approx(spark, tables):
    training, (ids, features, _) = read_valid_training_rows(tables).set_index(
        "row_id"
    ), brute.scoring(tables)
    result = collect_to_pandas(
        jobs.nearest_neighbours_approx(spark, tables), "t_id", "neighbour_no"
    )
    assert (
        result.t_id.tolist() == np.repeat(ids, 5).tolist()
        and not result.duplicated(["t_id", "row_id"]).any()
    )
    assert result.equals(result.sort_values(["t_id", "distance", "row_id"]))
    neighbours, targets = split_features_labels(training.loc[result.row_id])
    np.testing.assert_allclose(
        result.distance,
        np.linalg.norm(neighbours - features.repeat(5, axis=0), axis=1),
        atol=1e-6,
    )
    assert result.target.tolist() == targets.tolist()
    kth_distances = np.linalg.norm(
        split_features_labels(training)[0][
            brute.nearest(split_features_labels(training)[0], features, 5)[:, -1]
        ]
        - features,
        axis=1,
    )
    assert np.mean(result.distance <= kth_distances.repeat(5) + 1e-7) >= 0.95


def test_naive_bayes_returns_valid_probabilities_for_outliers_and_missing_classes(
    spark, odd, blank
):
    blank.write("scoring_rows", [(1, *[1e300] * 12), (2, *[-1e200, 1e150] * 6)])
    blank.write("training_rows", odd.arrow("training_rows"))
    assert (
        collect_to_pandas(jobs.gaussian_nb_scores(spark, blank))
        .probability.between(0, 1)
        .all()
    )
    blank.write(
        "training_rows",
        [row for row in odd.records("training_rows") if row["target"] == 0],
    )
    assert_rows_equal(jobs.gaussian_nb_scores(spark, blank), [(1, 0.0, 0), (2, 0.0, 0)])


JOBS_REQUIRING_TWO_CLASSES = """
    logistic_submission scaler_leaderboard logistic_grid_search tuned_submission voting_comparison dummy_baselines
    holdout_class_report stacking_cross_validation stacking_grid_search model_recipe_search nb_combiner
    best_model_store pca_logistic ensemble_member_outputs tree_classifiers_out_of_fold decision_regions
    linear_svc_margins multiclass_calibration_check
""".split()


@pytest.fixture
def one_class(blank):
    blank.write("training_rows", [(key, *[key / 20] * 12, 1) for key in range(20)])
    blank.write("class_points", [(key, key / 2, 1.0, "only") for key in range(20)])
    return blank.write("scoring_rows", [(1, *[0.5] * 12)])

"""Test numerical stability with synthetic, finite outliers that are many orders of magnitude too large."""

from fractions import Fraction

import numpy as np
import pytest

from foldwise import jobs
from foldwise.operators.linear import Logistic
from tests.support import brute_tabular as brute
from tests.support.tables import collect_to_pandas


def inject_feature_values(source, destination, target: int = 1, **values: float):
    """Copy the training and scoring tables, setting `values` on one valid training row with the given target."""
    rows = source.records("training_rows")
    row_id = (
        brute.read_valid_training_rows(source)
        .query(f"target == {target}")
        .row_id.iloc[5]
    )
    destination.write(
        "training_rows",
        [row | values if row["row_id"] == row_id else row for row in rows],
    )
    return destination.write("scoring_rows", source.arrow("scoring_rows"))


@pytest.mark.parametrize(
    "values",
    [{"feature3": 1e9}, {"feature3": 1e9, "feature8": -4e8}],
    ids=["one", "two"],
)
def test_pca_matches_svd(spark, sample, blank, values):
    tables = inject_feature_values(sample, blank, **values)
    (x, _), (_, x_test, _) = brute.split_features_labels(
        brute.read_valid_training_rows(tables)
    ), brute.scoring(tables)
    components = np.linalg.svd(x - x.mean(axis=0), full_matrices=False).Vh[:5]
    components *= np.sign(components[np.arange(5), np.abs(components).argmax(axis=1)])[
        :, None
    ]
    actual = (
        collect_to_pandas(jobs.pca_logistic(spark, tables), "t_id")
        .dropna()
        .filter(like="pc")
    )
    np.testing.assert_allclose(
        actual, (x_test - x.mean(axis=0)) @ components.T, rtol=1e-12, atol=1e-6
    )


@pytest.mark.parametrize(
    "values", [{"wind": 1e15}, {"wind": 1e10, "humidity": 3e9}], ids=["one", "two"]
)
def test_least_squares_matches_exact_rational_solution(spark, odd, blank, values):
    obs_id = brute.split_demand_by_date(odd)[0].obs_id.iloc[5]
    blank.write(
        "demand_log",
        [
            row | values if row["obs_id"] == obs_id else row
            for row in odd.records("demand_log")
        ],
    )
    training, holdout = (
        rows.assign(one=1.0) for rows in brute.split_demand_by_date(blank)
    )
    input_cols = ["one", *brute.CONTINUOUS_FIELDS, "days"]
    rational_matrix = np.vectorize(Fraction)(
        training[[*input_cols, "demand"]].to_numpy()
    )
    normal_equations = rational_matrix[:, :-1].T @ rational_matrix
    for column in range(len(input_cols)):
        pivot_row = normal_equations[column] / normal_equations[column, column]
        normal_equations -= np.outer(normal_equations[:, column], pivot_row)
        normal_equations[column] = pivot_row
    actual = collect_to_pandas(
        jobs.linear_regression(spark, blank), "obs_id"
    ).prediction
    np.testing.assert_allclose(
        actual, holdout[input_cols] @ normal_equations[:, -1].astype(float), rtol=1e-6
    )


def test_naive_bayes_returns_valid_probabilities(spark, odd, blank):
    """The outlier inflates its class's variance so much that only similarly extreme rows are assigned to it."""
    tables = inject_feature_values(odd, blank, feature3=1e200)
    tables.write(
        "scoring_rows",
        [
            (key, 0.5, 0.5, value, *[0.5] * 9)
            for key, value in enumerate([0.5, 1e199, -1e308])
        ],
    )
    x, y = brute.split_features_labels(brute.read_valid_training_rows(tables))
    inlier_probability = brute.fit_naive_bayes(x / 1e150, y)(
        np.full((1, 12), 0.5e-150)
    )[0, 1]
    actual = collect_to_pandas(jobs.gaussian_nb_scores(spark, tables), "t_id")
    assert actual.probability.tolist() == pytest.approx(
        [inlier_probability, 1, 1]
    ) and actual.prediction.tolist() == [0, 1, 1]


@pytest.mark.parametrize("target", [1, 0], ids=["agreeing", "opposing"])
def test_logistic_regression_handles_value_whose_square_overflows(
    spark, odd, blank, target
):
    """An outlier consistent with the other rows has no effect. A conflicting one forces its feature's weight to 0."""
    top_feature_idx = (
        Logistic()
        .fit_block(*brute.split_features_labels(brute.read_valid_training_rows(odd)))
        .coefficients[1, 1:]
        .argmax()
    )
    tables = inject_feature_values(
        odd, blank, target, **{brute.FEATURES[top_feature_idx]: 1e200}
    )
    (x, y), (_, x_test, _) = brute.split_features_labels(
        brute.read_valid_training_rows(tables)
    ), brute.scoring(tables)
    inlier_mask = x[:, top_feature_idx] < 1e200
    feature_mask = np.arange(12) != (-1 if target else top_feature_idx)
    expected = brute.fit_logistic(x[inlier_mask][:, feature_mask], y[inlier_mask])(
        x_test[:, feature_mask]
    )
    actual = (
        collect_to_pandas(jobs.logistic_submission(spark, tables), "t_id")
        .dropna()
        .probability
    )
    np.testing.assert_allclose(actual, expected, atol=1e-6)

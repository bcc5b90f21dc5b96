"""Test the demand regressors against exact solutions where the fit is unique, and by holdout error otherwise."""

from datetime import datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from foldwise import jobs
from tests.support.brute_tabular import (
    CONTINUOUS_FIELDS,
    is_complete,
    split_demand_by_date,
    nearest,
)
from tests.support.tables import assert_rows_equal, collect_to_pandas

INPUT_COLUMNS = [*CONTINUOUS_FIELDS, "days"]


def build_design_matrix(rows) -> np.ndarray:
    return np.c_[np.ones(len(rows)), rows[INPUT_COLUMNS]]


def mean_absolute_error(result) -> float:
    return (result.prediction - result.demand).abs().mean()


def mean_baseline_error(tables) -> float:
    training, holdout = split_demand_by_date(tables)
    return (holdout.demand - training.demand.mean()).abs().mean()


def test_linear_regression(spark, tables):
    training, holdout = split_demand_by_date(tables)
    predictions = (
        build_design_matrix(holdout)
        @ np.linalg.lstsq(build_design_matrix(training), training.demand)[0]
    )
    assert_rows_equal(
        jobs.linear_regression(spark, tables),
        list(zip(holdout.obs_id, holdout.demand, predictions)),
    )


@pytest.mark.parametrize("job", [jobs.linear_regression, jobs.robust_regression])
def test_handles_collinear_and_constant_features(spark, odd, blank, job):
    rows = [row for row in odd.records("demand_log") if row["temperature"] is not None]
    for row in rows:
        row.update(
            humidity=2 * row["temperature"], wind=0.1, demand=5 + 3 * row["temperature"]
        )
    assert (
        mean_absolute_error(
            collect_to_pandas(job(spark, blank.write("demand_log", rows)))
        )
        < 1e-4
    )


def test_elastic_net_satisfies_kkt_conditions(spark, tables):
    (training, holdout), result = split_demand_by_date(tables), collect_to_pandas(
        jobs.elastic_net_regression(spark, tables), "obs_id"
    )
    mean = training[INPUT_COLUMNS].mean()
    std = training[INPUT_COLUMNS].std(ddof=0)
    x_train, x_holdout = (
        build_design_matrix((rows[INPUT_COLUMNS] - mean) / std)
        for rows in (training, holdout)
    )
    coefficients = np.linalg.lstsq(x_holdout, result.prediction)[0]
    mean_residual, *neg_gradients = (
        (training.demand - x_train @ coefficients) @ x_train / len(x_train)
    )
    assert mean_residual == pytest.approx(0, abs=1e-7)
    for weight, neg_gradient in zip(coefficients[1:], neg_gradients):
        assert (
            abs(neg_gradient) <= 0.5
            if abs(weight) < 1e-9
            else neg_gradient == pytest.approx(0.5 * np.sign(weight) + 0.5 * weight)
        )


def test_robust_regression_ignores_outliers(spark, sample, blank):
    clean_mae = mean_absolute_error(
        collect_to_pandas(jobs.robust_regression(spark, sample))
    )
    assert clean_mae <= 1.05 * mean_absolute_error(
        collect_to_pandas(jobs.linear_regression(spark, sample))
    )
    training, _ = split_demand_by_date(sample)
    outlier_ids = set(training.nlargest(len(training) // 200, "demand").obs_id)
    rows = sample.records("demand_log")
    rows_with_outliers = [
        row | {"demand": 100 * row["demand"]} if row["obs_id"] in outlier_ids else row
        for row in rows
    ]
    assert (
        mean_absolute_error(
            collect_to_pandas(
                jobs.robust_regression(
                    spark, blank.write("demand_log", rows_with_outliers)
                )
            )
        )
        < 1.01 * clean_mae
    )


def test_tree_regressors(spark, sample):
    result, (training, holdout) = collect_to_pandas(
        jobs.tree_regressors(spark, sample)
    ), split_demand_by_date(sample)
    models = ["tree", "forest", "randomised", "boosted"]
    assert result.model.value_counts().to_dict() == dict.fromkeys(models, len(holdout))
    for name, rows in result.groupby("model"):
        assert mean_absolute_error(rows) < 0.8 * mean_baseline_error(sample)
        assert (
            name == "boosted"
            or rows.prediction.between(
                training.demand.min(), training.demand.max()
            ).all()
        )


def test_regression_stack_does_not_leak_holdout_labels(spark, sample, blank):
    result = collect_to_pandas(jobs.regression_stack(spark, sample), "obs_id")
    assert mean_absolute_error(result) < 0.85 * mean_baseline_error(sample)
    holdout_ids = set(result.obs_id)
    modified_rows = [
        row | {"demand": 1.0} if row["obs_id"] in holdout_ids else row
        for row in sample.records("demand_log")
    ]
    rerun_result = collect_to_pandas(
        jobs.regression_stack(spark, blank.write("demand_log", modified_rows[::-1])),
        "obs_id",
    )
    np.testing.assert_allclose(rerun_result.prediction, result.prediction)


def test_cluster_feature(spark, tables):
    rows = tables.frame("demand_log").drop_duplicates("obs_id").sort_values("obs_id")
    x = rows[CONTINUOUS_FIELDS][is_complete(rows, CONTINUOUS_FIELDS)].to_numpy()
    x, result = (x - x.mean(axis=0)) / x.std(axis=0), collect_to_pandas(
        jobs.cluster_feature(spark, tables), "obs_id"
    )
    centroids = np.array(
        [x[result.cluster == cluster].mean(axis=0) for cluster in (0, 1)]
    )
    assert centroids[0, 0] < centroids[1, 0]
    np.testing.assert_allclose(
        result.distance,
        np.linalg.norm(x[:, None] - centroids, axis=2).min(axis=1),
        atol=0.01,
    )
    assert len(x) < 2000 or (result.distance**2).mean() <= 2.25


def test_identical_rows_form_single_cluster(spark, blank):
    blank.write(
        "demand_log",
        [(key, None, 0.1, 0.2, 0.3, None, None, None, None) for key in range(3)],
    )
    assert_rows_equal(
        jobs.cluster_feature(spark, blank), [(key, 0, 0.0) for key in range(3)]
    )


@pytest.fixture
def only_late_rows(odd, blank):
    return blank.write(
        "demand_log", [row for row in odd.records("demand_log") if row["obs_id"] > 700]
    )


@pytest.mark.parametrize(
    "job",
    "linear_regression elastic_net_regression robust_regression tree_regressors regression_stack "
    "mixed_feature_union".split(),
)
def test_empty_training_set_raises(spark, only_late_rows, job):
    with pytest.raises(ValueError, match="no rows"):
        getattr(jobs, job)(spark, only_late_rows)


@pytest.mark.parametrize("job", [jobs.knn_regression, jobs.growth_trend])
def test_empty_training_set_returns_nulls(spark, only_late_rows, job):
    result = collect_to_pandas(job(spark, only_late_rows)).set_index("obs_id")
    assert len(result) and result.isna().all(axis=None)


def test_regression_stack_writes_base_model_outputs_and_uses_exact_knn(
    spark, odd, output
):
    jobs.regression_stack(spark, odd, output, rounds=2)
    outputs = (
        pq.read_table(output / "model_outputs").to_pandas().set_index("id").sort_index()
    )
    models = (
        "tree forest randomised boosted neighbours robust elastic_net cluster".split()
    )
    assert list(outputs) == ["label", "trains", *models] and set(outputs.cluster) == {
        0,
        1,
    }
    long_features = collect_to_pandas(jobs.mixed_feature_union(spark, odd))
    features = long_features.pivot(
        index="obs_id", columns="feature", values="feature_value"
    ).to_numpy()
    neighbour_labels = outputs.label[outputs.trains].to_numpy()[
        nearest(features[outputs.trains], features, 5, 6)
    ]
    np.testing.assert_allclose(outputs.neighbours, neighbour_labels.mean(axis=1))


def test_handles_high_cardinality_categorical_feature(spark, blank):
    timestamps = [
        datetime(2019, 1, 1) + timedelta(hours=hour) for hour in range(12_000)
    ] + [datetime(2020, 7, 1)] * 50
    rows = [
        (key, ts, key % 30, 50.0, 3.0, "sun", f"d{key % 12_000}", None, key % 30)
        for key, ts in enumerate(timestamps)
    ]
    features_df = jobs.mixed_feature_union(
        spark, blank.write("demand_log", rows)
    ).where("obs_id = 12007")
    districts = collect_to_pandas(features_df.where("startswith(feature, 'district=')"))
    assert len(districts) == 12_000 and districts.feature[
        districts.feature_value == 1
    ].tolist() == ["district=d7"]
    predictions = collect_to_pandas(
        jobs.regression_stack(spark, blank, rounds=2)
    ).prediction
    assert len(predictions) == 50 and predictions.between(0, 29).all()

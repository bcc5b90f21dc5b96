"""Test saving a model in one run and loading it for scoring in another."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from foldwise import jobs
from tests.support import brute_tabular as brute
from tests.support.tables import assert_rows_equal, read_csv_folder


def fit_scaled_polynomial(x: np.ndarray):
    def expand_polynomial(rows):
        factors = np.c_[np.ones(len(rows)), rows]
        return np.column_stack(
            [factors[:, i] * factors[:, j] for i in range(13) for j in range(i, 13)]
        )

    return lambda rows: brute.scaler("min_max", expand_polynomial(x))(
        expand_polynomial(rows)
    )


def fit_standardized_unit_vectors(x: np.ndarray):
    def project_and_normalize(rows):
        projected = (rows - x.mean(axis=0)) @ np.linalg.svd(
            x - x.mean(axis=0), full_matrices=False
        ).Vh[:5].T
        return brute.scaler("l2", projected)(projected)

    return lambda rows: brute.scaler("standard", project_and_normalize(x))(
        project_and_normalize(rows)
    )


def test_saved_pipeline_scores_without_training_data(
    spark, odd, blank, tmp_path, output
):
    (x, y), (ids, x_test, unscored_ids) = brute.split_features_labels(
        brute.read_valid_training_rows(odd)
    ), brute.scoring(odd)
    probabilities = brute.fit_logistic(fit_scaled_polynomial(x)(x), y)(
        fit_scaled_polynomial(x)(x_test)
    )
    expected = [*zip(ids, probabilities), *((key, None) for key in unscored_ids)]
    assert_rows_equal(
        jobs.stored_model_scoring(spark, odd, tmp_path / "trained"), expected, atol=1e-7
    )
    blank.write("scoring_rows", odd.arrow("scoring_rows"))
    assert_rows_equal(
        jobs.stored_model_scoring(
            spark, blank, output, model=f"{tmp_path}/trained/model"
        ),
        expected,
        atol=1e-7,
    )
    assert sorted(read_csv_folder(output / "submission").t_id) == ids
    assert (
        sorted(pq.read_table(output / "quarantine")["t_id"].to_pylist()) == unscored_ids
    )

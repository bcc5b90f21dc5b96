"""Test bounded hash sampling against a full sort, and the Adam update step."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwise.llm.training import Adam, hash_sample


@pytest.mark.parametrize(
    "count, total",
    [(20_000, 20_000), (20_000, 10**12), (20_000, 10), (30, 10**6), (0, 10**6)],
)
def test_hash_sample_is_independent_of_row_count_estimate(spark, count, total):
    df = spark.range(count)
    expected = df.orderBy(F.xxhash64("id")).collect()[:100]
    assert hash_sample(df, 100, "id", total=total).collect() == expected


def test_hash_sample_materialises_few_extra_rows(spark):
    sample_df = hash_sample(
        spark.range(200_000, numPartitions=40), 100, "id", total=200_000
    )
    assert 100 <= spark.read.parquet(*sample_df.inputFiles()).count() < 400


def test_adam_step_matches_formula_without_copying_parameters():
    gradient = np.random.default_rng(0).normal(size=(100_001, 5))
    params = np.zeros_like(gradient)
    optimiser = Adam([params], rate=0.5)
    tracemalloc.start()
    optimiser.step([gradient])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    np.testing.assert_allclose(
        params, -0.5 * gradient / (np.abs(gradient) + 1e-7), rtol=1e-12
    )
    assert peak_bytes < params.nbytes / 2

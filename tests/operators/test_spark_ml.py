"""Test that Spark ML fits limit their shuffle and cache usage without changing the fitted models."""

import threading

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier

from foldwise import runtime
from foldwise.operators.trees import RandomForest
from foldwise.runtime import create_local_df

SUBSET_FILTERS = ["id % 2 = 0", "id % 2 = 1"]


@pytest.fixture(scope="module")
def rows(spark):
    points = np.random.default_rng(0).normal(size=(300, 3)).tolist()
    records = [
        (key, point, int(point[0] * point[1] > point[2]))
        for key, point in enumerate(points)
    ]
    return create_local_df(
        spark, records, "id bigint, features array<double>, label int"
    )


def get_tree_splits(model) -> str:
    return model.fitted.toDebugString.partition("\n")[2]


def test_fits_run_sequentially_when_storage_is_insufficient(rows, monkeypatch):
    barrier = threading.Barrier(2)
    wait_results = []
    original_fit = RandomForestClassifier.fit

    def fit_with_barrier(estimator, train_df):
        try:
            wait_results.append(barrier.wait(timeout=2))
        except threading.BrokenBarrierError:
            wait_results.append(None)
        return original_fit(estimator, train_df)

    monkeypatch.setattr(RandomForestClassifier, "fit", fit_with_barrier)
    monkeypatch.setattr(runtime, "STORAGE_BYTES_PER_CORE", 1)
    RandomForest(3, 2).fit_each(rows, SUBSET_FILTERS)
    assert wait_results == [None, None]


def test_low_storage_disables_node_id_cache_without_changing_trees(rows, monkeypatch):
    cached_model = RandomForest(5, 4).fit(rows)
    monkeypatch.setattr(runtime, "STORAGE_BYTES_PER_CORE", 1)
    uncached_model = RandomForest(5, 4).fit(rows)
    assert (
        cached_model.fitted.getCacheNodeIds()
        and not uncached_model.fitted.getCacheNodeIds()
    )
    assert get_tree_splits(uncached_model) == get_tree_splits(cached_model)

"""Test row numbers, running totals, quantiles and split cutoffs across many partitions, with one skewed group."""

import numpy as np
import pandas as pd
import pytest

from foldwise.operators import passes
from foldwise.operators.profiling import integer_histogram
from foldwise.operators.ranking import (
    exact_quantiles,
    with_range_partition,
    add_row_numbers,
    with_running_totals,
)
from foldwise.operators.splits import (
    find_shuffle_key_cutoffs,
    with_shuffle_key,
    with_stratified_folds,
)
from foldwise.runtime import create_local_df
from tests.support.brute_tabular import shuffle_key, assign_stratified_folds
from tests.support.tables import assert_rows_equal, collect_to_pandas

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def values() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    groups = [
        "lonely",
        "pair",
        "pair",
        *rng.choice(["a", "hot", "hot", "hot", "z"], 1997),
    ]
    return pd.DataFrame(
        {
            "id": rng.permutation(2000) * 3 + 2**55,
            "label": groups,
            "n": rng.integers(0, 9, 2000),
        }
    )


@pytest.fixture
def rows(spark, values):
    return create_local_df(
        spark, values.itertuples(index=False), "id bigint, label string, n bigint"
    )


def test_skewed_group_spans_partitions(rows):
    assert (
        collect_to_pandas(with_range_partition(rows, ["label", "id"]))
        .query("label == 'hot'")["_part"]
        .nunique()
        >= 4
    )


def test_add_row_numbers(rows, values):
    result_df, row_count = add_row_numbers(rows, "id")
    assert row_count == len(values) and collect_to_pandas(
        result_df, "id"
    ).position.tolist() == list(range(row_count))
    assert add_row_numbers(rows.where("n < 0"), "id")[1] == 0


def test_running_totals(rows, values):
    ordered = values.sort_values("id")
    by_group = ordered.groupby("label").n
    expected = zip(ordered.id, by_group.cumsum() - ordered.n, by_group.transform("sum"))
    assert_rows_equal(
        with_running_totals(rows, "id", ["label"], ["n"]).select(
            "id", "n_below", "n_total"
        ),
        list(expected),
    )


def test_exact_quantiles_interpolate_between_ties(rows, values):
    probabilities = [0.0, 0.25, 0.5, 0.9, 1.0]
    for label, quantiles in exact_quantiles(
        rows, "n", ["label"], probabilities
    ).collect():
        assert quantiles == pytest.approx(
            np.quantile(values.n[values.label == label], probabilities)
        )


def test_stratified_folds_assign_small_classes_to_first_folds(rows):
    result = collect_to_pandas(
        with_stratified_folds(rows, {"three": 3, "seven": 7}), "id"
    )
    assert (
        result.three.tolist()
        == assign_stratified_folds(result.label.to_numpy(), 3).tolist()
    )
    assert (
        result.seven.tolist()
        == assign_stratified_folds(result.label.to_numpy(), 7).tolist()
    )


def test_shuffle_key_cutoffs_give_exact_split_sizes(rows, values):
    sizes = [0, 1, *range(500, 900), 1999, 2000]
    total, cutoffs = find_shuffle_key_cutoffs(
        with_shuffle_key(rows, 5, "id"), lambda _: sizes
    )
    assert (
        total == 2000
        and np.searchsorted(
            sorted(shuffle_key(5, key) for key in values.id), cutoffs
        ).tolist()
        == sizes
    )


def test_histogram_of_constant_and_empty_input(rows):
    assert_rows_equal(
        integer_histogram(rows.selectExpr("4L AS n"), "n", 50), [(0, 4.0, 4.0, 2000)]
    )
    assert_rows_equal(integer_histogram(rows.where("n < 0"), "n", 50), [])


def test_tree_aggregation_merges_partial_sums(spark, monkeypatch):
    monkeypatch.setattr(passes, "FAN_IN", 3)
    aggregator = passes.TreeAggregator(spark.range(10, numPartitions=12))
    total = aggregator.total(lambda batch: [len(batch), batch["id"].sum().as_py()])
    assert total == [10, 45]

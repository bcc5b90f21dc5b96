"""Test the Voronoi top-k join against brute-force scoring of all pairs."""

from importlib.resources import files

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwise.llm import jobs, top_k
from foldwise.llm.top_k import quantize, top_inner_products
from foldwise.runtime import create_local_df
from tests.support.tables import assert_rows_equal

VECTORS_SCHEMA = "id bigint, vector array<bigint>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), candidate_id)
            for candidate_id, vector in candidates
            if candidate_id != query_id
        ]
        yield from (
            (query_id, rank, candidate_id, -score)
            for rank, (score, candidate_id) in enumerate(sorted(scores)[:k], 1)
        )


def assert_top_k_matches_brute_force(spark, rows, k=5, **kwargs):
    queries_df = create_local_df(spark, rows[::10], VECTORS_SCHEMA)
    candidates_df = create_local_df(spark, rows, VECTORS_SCHEMA)
    assert_rows_equal(
        top_inner_products(queries_df, candidates_df, k, **kwargs),
        list(brute_force_top_k(rows[::10], rows, k)),
    )


def test_clustered_vectors_give_exact_results_with_limited_replication(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    replication_stats = []
    original_route = top_k.route
    centroids = np.vstack([np.eye(6), -np.eye(6)]) * 1000
    vectors = centroids[rng.integers(12, size=3000)] + rng.normal(0, 2, (3000, 6))

    def counting_route(*args):
        queries_df, candidates_df = original_route(*args)
        replication_stats.append(
            candidates_df.agg(
                F.count_distinct("group", "id"), F.count_distinct("group")
            ).first()
        )
        return queries_df, candidates_df

    monkeypatch.setattr(top_k, "route", counting_route)
    assert_top_k_matches_brute_force(
        spark, list(enumerate(vectors.astype(int).tolist())), block_bytes=30 * 6 * 8
    )
    ((num_replicas, num_groups),) = replication_stats
    assert num_groups >= 10 and num_replicas < 3000 * num_groups / 3


def test_handles_varying_norms_ties_and_skew(spark, many_partitions):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-3, 4, (900, 3)) * rng.choice([1, 1, 50], (900, 1))
    vectors[::3], vectors[::70] = [2, 1, 0], 0
    assert_top_k_matches_brute_force(
        spark, list(enumerate(vectors.tolist(), -100)), block_bytes=25 * 3 * 8
    )


def test_scores_beyond_double_precision_are_exact(spark):
    assert_top_k_matches_brute_force(
        spark, [(i, [2**30, i % 7 + 1]) for i in range(30)]
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    valid_rows = [(0, [1, 2]), (1, [3]), (2, []), (3, [1, 1, 9]), (4, [2, 2])]
    rows = [
        *valid_rows,
        (4, [2, 2]),
        (4, [0, 0]),
        (None, [9, 9]),
        (5, None),
        (6, [1, None]),
    ]
    df = create_local_df(spark, rows, VECTORS_SCHEMA).withColumns(
        {"cell": F.lit(1), "score": F.lit("mine")}
    )
    assert_rows_equal(
        top_inner_products(df, df), list(brute_force_top_k(valid_rows, valid_rows, 10))
    )
    assert (
        top_inner_products(df, df.limit(0)).count()
        == top_inner_products(df.limit(0), df).count()
        == 0
    )


def test_quantize_floors_values_and_maps_non_finite_to_null(spark):
    df = create_local_df(
        spark,
        [([0.5, -0.0001, float("nan"), float("-inf"), None],)],
        "vector array<float>",
    )
    assert df.select(quantize("vector")).first()[0] == [512, -1, None, None, None]


@pytest.mark.usefixtures("many_partitions")
def test_job_matches_reference_sql(spark, sample):
    sql = files("foldwise.llm").joinpath("embedding_top_k.sql").read_text()
    assert_rows_equal(jobs.embedding_top_k(spark, str(sample)), sample.query(sql))

"""Test the Spark ML feature vectors assembled from categorical features."""

from foldwise.operators import spark_ml
from foldwise.runtime import create_local_df


def test_low_cardinality_builds_same_vector_without_json_round_trip(spark):
    records = [
        ([0.5, 0.0], [2, 0]),
        ([-1e300, 0.1], [None, 1]),
        ([3.0, 4.0], [7, None]),
    ]
    df = create_local_df(spark, records, "features array<double>, levels array<int>")
    dense_col, sparse_col = (
        spark_ml._assemble_feature_vector(df, num_levels) for num_levels in (3, 1000)
    )
    actual = [
        (list(dense), list(sparse.toArray()[:5]))
        for dense, sparse in df.select(dense_col, sparse_col).collect()
    ]
    assert actual == [
        (vector, vector)
        for vector in ([0.5, 0, 1, 0, 1], [-1e300, 0.1, 0, 1, 0], [3, 4, 0, 0, 0])
    ]
    assert "json" not in str(dense_col)

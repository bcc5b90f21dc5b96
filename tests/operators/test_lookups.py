"""Test that join strategies and partition counts adapt to data size and skew."""

import pytest

from foldwise import runtime
from foldwise.operators import lookups
from foldwise.operators.lookups import lookup_join
from foldwise.runtime import dealt, create_local_df
from tests.support.tables import assert_rows_equal


@pytest.mark.parametrize(
    "text_bytes, join", [(10_000, "BroadcastHashJoin"), (1000, "SortMergeJoin")]
)
def test_long_strings_disable_broadcast_and_hot_keys_span_partitions(
    spark, many_partitions, monkeypatch, text_bytes, join
):
    monkeypatch.setattr(runtime, "BROADCAST_TEXT_BYTES", text_bytes)
    monkeypatch.setattr(lookups, "ROWS_PER_KEY", 10)
    lookup = {"hot": 1, "cold": 2, "long" * 500: 3}
    keys = ["hot"] * 300 + ["cold", "unknown", None]
    df = create_local_df(spark, enumerate(keys), "id int, key string")
    joined_df = lookup_join(
        df, create_local_df(spark, lookup.items(), "key string, value int"), "key", "id"
    )
    assert_rows_equal(
        joined_df, [(key, row_id, lookup.get(key)) for row_id, key in enumerate(keys)]
    )
    assert join in joined_df._jdf.queryExecution().executedPlan().toString()
    assert (
        max(joined_df.rdd.glom().map(len).collect()) < 150
        or join == "BroadcastHashJoin"
    )


def test_partition_count_scales_with_input_bytes(spark, odd, monkeypatch):
    path = odd.folder / "training_rows.parquet"
    monkeypatch.setattr(runtime, "TASK_BYTES", path.stat().st_size / 499.5)
    assert (
        dealt(
            spark.read.parquet(str(path)).select("row_id"), "row_id"
        ).rdd.getNumPartitions()
        == 500
    )

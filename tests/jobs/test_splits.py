"""Test that random splits have exact sizes, sample uniformly, and do not depend on input row order."""

import math

import numpy as np
import pytest

from foldwise import jobs
from tests.support.tables import collect_to_pandas


@pytest.fixture
def reordered(tables, blank):
    return blank.write(
        "training_rows", tables.arrow("training_rows").sort_by("feature2")
    )


def test_holdout_split(spark, tables, reordered):
    result = collect_to_pandas(jobs.holdout_split(spark, tables), "row_id")
    row_count = len(tables.arrow("training_rows"))
    expected_sizes = -(-33 * row_count // 100), min(13000, row_count // 2)
    for is_holdout, size in zip(
        (result.by_fraction == "test", result.by_count == "valid"), expected_sizes
    ):
        assert len(is_holdout) == row_count and is_holdout.sum() == size
        assert all(
            abs(part.mean() - is_holdout.mean()) < 5 / math.sqrt(row_count)
            for part in np.array_split(is_holdout.to_numpy(), 4)
        )
    assert collect_to_pandas(jobs.holdout_split(spark, reordered), "row_id").equals(
        result
    )
    assert not collect_to_pandas(
        jobs.holdout_split(spark, tables, seed=1), "row_id"
    ).equals(result)


def test_chunk_three_way_split(spark, tables, reordered, many_partitions):
    result = collect_to_pandas(jobs.chunk_three_way_split(spark, tables), "row_id")
    assert (
        result.chunk_id.tolist()
        == (np.arange(len(tables.arrow("training_rows"))) // 1000).tolist()
    )
    for _, chunk in result.groupby("chunk_id"):
        test_size = -(-15 * len(chunk) // 100)
        train_size = 4 * (len(chunk) - test_size) // 5
        expected_sizes = {
            "test": test_size,
            "train": train_size,
            "calibrate": len(chunk) - test_size - train_size,
        }
        assert chunk.split.value_counts().to_dict() == expected_sizes
        assert np.flatnonzero(chunk.split == "test").mean() == pytest.approx(
            len(chunk) / 2, rel=0.25
        )
    assert collect_to_pandas(
        jobs.chunk_three_way_split(spark, reordered), "row_id"
    ).equals(result)

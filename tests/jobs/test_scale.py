"""Test the physical plans that jobs use for large inputs, and job results on empty tables."""

import re

import pytest

from foldwise import jobs
from foldwise.sources.tables import SCHEMAS
from tests.support.tables import Tables

# Matches Cartesian and nested loop joins, row-at-a-time Python UDFs, and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|Window .*\n.*\n.*SinglePartition"
)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_use_column_pruning_and_predicate_pushdown(spark, odd):
    assert "ReadSchema: struct<qid1:bigint,qid2:bigint>" in get_physical_plan(
        jobs.question_frequency(spark, odd)
    )
    plan = get_physical_plan(jobs.soft_vote(spark, odd))
    assert "GreaterThanOrEqual(probability,0.0)" in plan and "scored_at" not in plan


@pytest.fixture(scope="module")
def empty(tmp_path_factory) -> Tables:
    tables = Tables(tmp_path_factory.mktemp("empty"))
    for name in SCHEMAS:
        tables.write(name, [])
    return tables

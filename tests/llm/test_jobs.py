"""Test behavior shared by the jobs: the CLI, physical plans, and the absence of held-out label leakage."""

import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from foldwise import cli, runtime
from foldwise.llm import jobs
from tests.support.tables import assert_rows_equal


def test_cli_runs_job_with_options(spark, sample, output):
    argv = [
        "embedding_top_k",
        "--input",
        str(sample),
        "--output",
        str(output),
        "--k",
        "2",
    ]
    cli.run(spark, cli.build_parser(jobs).parse_args(argv))
    assert set(pq.read_table(output / "result")["rank"].to_pylist()) == {1, 2}


@pytest.mark.parametrize(
    "job",
    [jobs.piece_round_trip, jobs.benchmark_contamination, jobs.personal_data_spans],
)
def test_large_input_is_processed_once_without_shuffle(spark, sample, monkeypatch, job):
    monkeypatch.setattr(runtime, "SPLIT_BYTES", 0)
    plan = job(spark, str(sample))._jdf.queryExecution().executedPlan().toString()
    assert (
        "Exchange" not in plan
        and plan.count("makeValid") == 1
        and "struct<doc_id:bigint,text:string>" in plan
    )


@pytest.mark.parametrize(
    "job, folds, fold",
    [
        (jobs.toxicity_scores, 5, 0),
        (jobs.quality_scores, 4, 2),
        (jobs.document_languages, 4, 2),
    ],
)
def test_held_out_labels_and_sources_do_not_affect_scores(
    spark, sample, blank, job, folds, fold
):
    for table_name, overrides in {
        "labels": {"quality": 0, "toxic": 1},
        "documents": {"lang": "xx", "source": "xx"},
    }.items():
        rows = sample.records(table_name)
        modified_rows = [
            (
                row | overrides
                if zlib.crc32(str(row["doc_id"]).encode()) % folds == fold
                else row
            )
            for row in rows
        ]
        blank.write(
            table_name,
            pa.Table.from_pylist(modified_rows[::-1], sample.arrow(table_name).schema),
        )
    assert_rows_equal(
        job(spark, str(blank)), job(spark, str(sample)).toArrow(), atol=1e-3
    )

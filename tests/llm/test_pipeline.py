"""Test the pipeline end to end on a synthetic corpus with injected cases, and each stage on edge-case rows."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from foldwise.llm.inputs import load_tokenizer
from foldwise.runtime import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

RNG = random.Random(0)
CLEAN_TEXTS = [generate_text(RNG, RNG.randint(100, 1500)) for _ in range(90)]
LOW_QUALITY_TEXTS = [
    generate_text(RNG, 200).upper().replace(" ", "!! ") for _ in range(30)
]
QUESTION = generate_text(RNG, 19) + " end"
OPENING = generate_text(RNG, 100)
ENDING = generate_text(RNG, 900)
INJECTED_TEXTS = [
    CLEAN_TEXTS[0],
    CLEAN_TEXTS[1].replace(" ", "\n", 3),
    f"{OPENING} {QUESTION}",
    f"{QUESTION} {ENDING} ann@mail.example",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": documents(
            spark, [*CLEAN_TEXTS, *LOW_QUALITY_TEXTS, *INJECTED_TEXTS, None, ""]
        ),
        "labels": create_local_df(
            spark,
            enumerate([1] * len(CLEAN_TEXTS) + [0] * len(LOW_QUALITY_TEXTS)),
            "doc_id bigint, quality int",
        ),
        "benchmark": create_local_df(
            spark, [(1, QUESTION)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{input_dir}/{name}.parquet")
    return str(input_dir)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(
    spark, folder, output
):
    tokens_df = corpus_pipeline.run(spark, folder, str(output))
    decoded = dict(
        tokens_df.filter("round_trips")
        .select("doc_id", load_tokenizer().decode("ids"))
        .collect()
    )
    assert decoded == {**dict(enumerate(CLEAN_TEXTS)), 123: f" {ENDING} [EMAIL]"}
    stage_dfs = [
        spark.read.parquet(str(output / name)) for name, _ in corpus_pipeline.STAGES
    ]
    assert [df.count() for df in stage_dfs] == [94, 92, 91, 91, 91]
    assert stage_dfs[3].filter("n_chars != length(text)").isEmpty()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    docs_df = documents(
        spark,
        [*CLEAN_TEXTS[:3], CLEAN_TEXTS[3], CLEAN_TEXTS[3], *EDGE_CASE_TEXTS],
        [0, 1, None, 3, 3, *range(200, 215)],
    )
    conflicting_columns = (
        "score",
        "label",
        "fingerprint",
        "overlap",
        "spans",
        "ids",
        "_work0",
        "_WORK1",
    )
    docs_df = docs_df.withColumns(
        {column: F.lit("mine") for column in conflicting_columns}
    )
    result = stage(spark, docs_df, folder).toArrow()
    ids = result["doc_id"].to_pylist()
    assert {0, 1, None} <= set(ids) and ids.count(3) == (
        1 if name == "simhash_near_dedup" else 2
    )
    if name != "sentencepiece":
        assert result.column_names == docs_df.columns
        assert all(
            set(result[column].to_pylist()) == {"mine"}
            for column in conflicting_columns
        )
    assert stage(spark, docs_df.limit(0), folder).count() == 0

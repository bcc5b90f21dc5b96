"""Pipeline from raw documents to training tokens: quality filter, deduplicate, decontaminate, redact and tokenise.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the `labels` and
`benchmark` tables. Every stage but the last preserves its input columns, including extra columns with any
name. Empty input produces empty output. Usage: `python corpus_pipeline.py INPUT OUTPUT`.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.columns import with_expensive_column, unique_column_name
from foldwise.llm.decontamination import decontaminate
from foldwise.llm.inputs import load_tokenizer, read_table
from foldwise.llm.jobs import MIN_QUALITY_SCORE, quality_score
from foldwise.llm.pii import fit_pii_model, redact
from foldwise.llm.simhash import drop_near_duplicates
from foldwise.runtime import build_session, repartition_small_input
from foldwise.sources.sinks import JobOutput


def _apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a text transformation and recompute `n_chars` for rows whose text changed."""
    original_text_col = unique_column_name(docs)
    transformed_df = transform(
        repartition_small_input(docs).withColumn(original_text_col, F.col("text"))
    )
    n_chars = F.when(
        F.col("text").eqNullSafe(F.col(original_text_col)), F.col("n_chars")
    ).otherwise(F.length("text"))
    return transformed_df.withColumn("n_chars", n_chars).drop(original_text_col)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null or blank text.

    Duplicate rows are all kept or all dropped. Nulls in other columns do not cause a row to be dropped.
    """
    docs = repartition_small_input(docs)
    return docs.filter(quality_score(spark, docs, sf_dir) >= MIN_QUALITY_SCORE)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate group; null IDs sort last.

    Identical rows count as duplicates, and null and blank texts form a single group.
    """
    return drop_near_duplicates(repartition_small_input(docs), shingle=3, distance=3)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages, and strip such passages from the rest.

    Rows with no benchmark passage pass through unchanged, including duplicates and rows with null or empty text.
    """
    return _apply_text_transform(
        docs, lambda df: decontaminate(df, read_table(spark, sf_dir, "benchmark"))
    )


def redact_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]`. No rows are dropped, and null text stays null."""
    return _apply_text_transform(docs, lambda df: redact(df, fit_pii_model(df)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id`, token `ids`, `n_tokens` and `round_trips` (whether the IDs decode to the text).

    Null or empty text yields only the BOS and EOS tokens.
    """
    encoded_df = with_expensive_column(
        repartition_small_input(docs.select("doc_id", "text")),
        "found",
        load_tokenizer().encode_and_verify("text"),
    )
    n_tokens = F.size("found.ids").cast("long").alias("n_tokens")
    return encoded_df.select("doc_id", "found.ids", n_tokens, "found.round_trips")


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("pii", redact_pii),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output.

    Each stage is written under its name in `output_dir`, which defaults to a new directory in `spark.checkpoint.dir`.
    """
    docs = read_table(spark, sf_dir, "documents")
    sink = JobOutput(spark, output_dir)
    for name, stage in STAGES:
        docs = sink.table(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "input", help="the folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="the folder for each stage's table")
    options = parser.parse_args()
    run(build_session(), options.input, options.output)

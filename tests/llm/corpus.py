"""Small test corpora. All texts, names, numbers and credentials here and in the tests that use them are synthetic."""

import hashlib
import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from foldwise.runtime import create_local_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two Words",
    "\x00nul\x1f and \x7f controls",
    "ÉCOLE İstanbul straße ǅ “curly” — no\u00a0break\u2028line",
    "漢字だけの文章には空白がありません" * 40,
    "😀 𐍈 \ufffd ▁marked ▁",
    "12345 !!! ...",
    "same text",
    "same text",
    "x" * 70_000,
    " " * 3000 + "end",
    "a long text with many words. " * 50_000,
]


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    ids = range(len(texts)) if ids is None else ids
    rows = [
        (doc_id, text, None, None, None if text is None else len(text))
        for doc_id, text in zip(ids, texts, strict=True)
    ]
    return create_local_df(spark, rows, DOCUMENTS_SCHEMA).repartition(3)


def make_labels_df(spark: SparkSession, labels: Sequence[int | None]) -> DataFrame:
    return create_local_df(spark, enumerate(labels), "doc_id bigint, label int")


def evaluate_column(
    spark: SparkSession, texts: Sequence[str | None], column: Column
) -> list:
    """Evaluate a column expression over `text` and return the results in input order."""
    result = documents(spark, texts).select("doc_id", column.alias("value")).toArrow()
    return result.sort_by("doc_id")["value"].to_pylist()


def generate_text(
    rng: random.Random,
    num_words: int,
    syllables: str = "ba ko mi tu ren sal vo ne dri pa",
) -> str:
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )
    return " ".join(word + rng.choice([""] * 9 + [",", "."]) for word in words)


def sha256_hex(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()

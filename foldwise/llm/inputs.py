"""Input table readers and tokenizer loading for the corpus jobs."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.sentence_pieces import PieceTokenizer

DEFAULT_TOKENIZER = "piece_bpe_32k.model"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<name>.parquet`, which may be a single file or a directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out(num_folds: int, fold: int) -> Column:
    """Return whether a document is in `fold`, assigned by the CRC-32 of `doc_id` as a string, modulo `num_folds`."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold


def read_training_labels(
    spark: SparkSession, folder: str, label_col: str, held_out: Column
) -> DataFrame:
    """Read `doc_id` and `label_col` (aliased to `label`) from the `labels` table, excluding held-out rows."""
    return (
        read_table(spark, folder, "labels")
        .filter(~held_out)
        .select("doc_id", F.col(label_col).alias("label"))
    )


def load_tokenizer(model_file: str | None = None) -> PieceTokenizer:
    """Load a SentencePiece model, defaulting to `$TOKENIZER_DIR/piece_bpe_32k.model`."""
    if not model_file and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a model file, or set TOKENIZER_DIR to the folder that holds {DEFAULT_TOKENIZER}"
        )
    return PieceTokenizer.load(
        model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )

"""Jobs that assign training rows to holdout sets, chunks and folds."""

from pyspark.sql import DataFrame, SparkSession

from foldwise.operators.splits import (
    ceil_percent,
    find_shuffle_key_cutoffs,
    with_alternating_split,
    with_chunk_split,
    with_shuffle_key,
    with_stratified_folds,
)
from foldwise.sources.tables import Source, read_table


def holdout_split(
    spark: SparkSession,
    source: Source,
    *,
    test_percent: int = 33,
    valid_rows: int = 13_000,
    seed: int = 42,
) -> DataFrame:
    """Hold out an exact percentage of the rows (`by_fraction`) and an exact count, capped at half (`by_count`)."""
    keyed_df = with_shuffle_key(
        read_table(spark, source, "training_rows").select("row_id"), seed, "row_id"
    )
    _, (test_cutoff, validation_cutoff) = find_shuffle_key_cutoffs(
        keyed_df,
        lambda total: [ceil_percent(total, test_percent), min(valid_rows, total // 2)],
    )
    return keyed_df.selectExpr(
        "row_id",
        f"if(draw < '{test_cutoff}', 'test', 'train') AS by_fraction",
        f"if(draw < '{validation_cutoff}', 'valid', 'train') AS by_count",
    )


def chunk_three_way_split(
    spark: SparkSession, source: Source, *, chunk_size: int = 1000, seed: int = 42
) -> DataFrame:
    """Group the rows into consecutive chunks and randomly split each into training, calibration and test sets."""
    row_ids_df = read_table(spark, source, "training_rows").select("row_id")
    return with_chunk_split(row_ids_df, chunk_size, seed, "row_id").select(
        "row_id", "chunk_id", "split"
    )


def stratified_folds(spark: SparkSession, source: Source) -> DataFrame:
    """Assign labelled rows to unshuffled stratified 3-fold and 5-fold splits and an alternating train/test split."""
    labelled_df = (
        read_table(spark, source, "training_rows")
        .select("row_id", "target")
        .filter("target IN (0, 1)")
    )
    folds_df = with_stratified_folds(
        labelled_df, {"fold_of_3": 3, "fold_of_5": 5}, "row_id", "target"
    )
    return with_alternating_split(folds_df, "row_id").selectExpr(
        *folds_df.columns, "if(held_out, 'test', 'train') AS alternating"
    )

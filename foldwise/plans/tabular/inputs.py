"""Load the training and scoring tables with the schema that learners expect."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.numeric import all_finite, nested_literal
from foldwise.operators.learners import to_labelled_features, feature_columns
from foldwise.operators.splits import (
    ceil_percent,
    with_shuffle_key,
    with_holdout,
    with_stratified_folds,
)
from foldwise.runtime import cached, repartition_small_input
from foldwise.sources.ingest import row_status
from foldwise.sources.sinks import JobOutput
from foldwise.sources.tables import Source, read_table


class FeatureTables:
    """Provides access to `training_rows` (`row_id`, features, `target`) and `scoring_rows` (`t_id`, same features).

    Every column except the key and the target is a feature. A row is *complete* if all its features
    are finite, and *valid* for training if it is complete and its target is 0 or 1.
    """

    def __init__(self, spark: SparkSession, source: Source):
        self.spark, self.source = spark, source
        self.training_table = read_table(spark, source, "training_rows")
        self.names = feature_columns(self.training_table, "row_id", "target")
        self._complete = all_finite(self.names).alias("complete")

    @cached_property
    def scoring_table(self) -> DataFrame:
        """The scoring table, validated to have the same feature columns as the training table."""
        scoring_df = read_table(self.spark, self.source, "scoring_rows")
        mismatched_cols = set(feature_columns(scoring_df, "t_id")) ^ set(self.names)
        if mismatched_cols:
            raise ValueError(
                f"training and scoring rows differ in the features {sorted(mismatched_cols)}"
            )
        return scoring_df

    @cached_property
    def all_training(self) -> DataFrame:
        """All training rows, with columns `id`, `features`, `label` and `complete`."""
        return to_labelled_features(
            self.training_table, "row_id", self.names, "target", self._complete
        )

    @cached_property
    def all_scoring(self) -> DataFrame:
        """All scoring rows, with columns `id`, `features` and `complete`."""
        return to_labelled_features(
            self.scoring_table, "t_id", self.names, None, self._complete
        )

    @cached_property
    def training(self) -> DataFrame:
        """The valid training rows."""
        valid_df = self.all_training.filter("complete AND label IN (0, 1)")
        return valid_df.selectExpr("id", "features", "int(label) AS label")

    @cached_property
    def scoring(self) -> DataFrame:
        """The complete scoring rows."""
        return self.all_scoring.filter("complete").drop("complete")

    def cached_training(self) -> AbstractContextManager[DataFrame]:
        """Return a context manager that caches the valid training rows, so a multi-pass fit reads them once."""
        return cached(repartition_small_input(self.training))

    @contextmanager
    def folded(self, num_folds: int) -> Iterator[DataFrame]:
        """Yield the cached training rows with a stratified `fold` column."""
        with self.cached_training() as train_df:
            yield with_stratified_folds(train_df, num_folds)

    @contextmanager
    def holdout(self, percent: int, seed: int) -> Iterator[DataFrame]:
        """Yield the cached training rows with `held_out` set to true for a random `percent` of them, rounded up."""
        with cached(
            with_shuffle_key(repartition_small_input(self.training), seed, "id")
        ) as train_df:
            yield with_holdout(train_df, lambda total: ceil_percent(total, percent))

    def per_feature(self, df: DataFrame, key_col: str, *array_cols: str) -> DataFrame:
        """Explode per-feature arrays into one row per id and feature name, renaming `id` to `key_col`."""
        exploded_df = df.select(
            F.col("id").alias(key_col),
            F.posexplode(F.arrays_zip(*array_cols)).alias("index", "values"),
        )
        return exploded_df.select(
            key_col,
            nested_literal(self.names, "array<string>")[F.col("index")].alias(
                "feature"
            ),
            "values.*",
        )

    def quarantine(self, job_output: JobOutput) -> None:
        """Write invalid training and scoring rows to the `quarantine` table, with the reason in `status`."""
        train_df = self.training_table.withColumn(
            "status", row_status(self.names, "target")
        )
        scoring_df = self.scoring_table.withColumn("status", row_status(self.names))
        job_output.table(
            "quarantine",
            train_df.unionByName(scoring_df, allowMissingColumns=True).filter(
                "status != 'ok'"
            ),
        )


def null_if_incomplete(col_name: str) -> Column:
    """Return the named column, set to null for rows whose features are not all finite."""
    return F.when(F.col("complete"), F.col(col_name)).alias(col_name)

"""Base classes and shared helpers for learners and models.

Learners fit on *labelled rows*: a unique `id`, finite `features` (an array of doubles) and a
`label`, which is a zero-based class index or a regression target. Classification models add an
array of class probabilities; regression models add a numeric prediction.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.numeric import nested_literal, quote_identifier
from foldwise.functions.vectors import softmax, array_from_exprs
from foldwise.runtime import map_concurrently

# Subsets are defined by SQL predicates; this one matches every row.
ALL_ROWS = "true"


def assemble_features(exprs: Sequence[str], name: str = "features") -> Column:
    """Build a feature array from SQL expressions and store its width in the column metadata."""
    return array_from_exprs(f"double({expr})" for expr in exprs).alias(
        name, metadata={"width": len(exprs)}
    )


def feature_columns(df: DataFrame, *exclude_cols: str) -> list[str]:
    """Return all column names except the given key and label columns."""
    return [name for name in df.columns if name not in exclude_cols]


def to_labelled_features(
    df: DataFrame,
    key: str,
    feature_cols: Sequence[str],
    label_col: str | None = None,
    *extra_cols,
) -> DataFrame:
    """Convert a wide table to the schema that learners and models expect."""
    label_exprs = [F.col(label_col).alias("label")] if label_col else []
    return df.select(
        F.col(key).alias("id"),
        assemble_features([quote_identifier(name) for name in feature_cols]),
        *label_exprs,
        *extra_cols,
    )


def index_classes(df: DataFrame) -> tuple[DataFrame, list]:
    """Replace each non-null `label` with its index in the sorted labels, and also return those labels."""
    classes = sorted(row.label for row in df.select("label").distinct().collect())
    class_array = nested_literal(
        classes, f"array<{df.schema['label'].dataType.simpleString()}>"
    )
    class_index = (F.array_position(class_array, F.col("label")) - 1).cast("int")
    return (
        df.withColumn("label", class_index).withMetadata(
            "label", {"classes": len(classes)}
        ),
        classes,
    )


def feature_width(df: DataFrame) -> int:
    """Return the number of features from the column metadata, falling back to the first row."""
    return (
        df.schema["features"].metadata.get("width")
        or df.select(F.size("features")).first()[0]
    )


def class_count(df: DataFrame) -> int:
    """Return the number of classes: two, unless `index_classes` found more."""
    return max(2, df.schema["label"].metadata.get("classes", 2))


def explode_subsets(df: DataFrame, subsets: Sequence[str]) -> DataFrame:
    """Emit each row once per subset it belongs to, with the subset's index in `subset`."""
    if len(subsets) == 1:
        return df.filter(subsets[0]).withColumn("subset", F.lit(0))
    exploded_df = df.selectExpr(
        "*", f"posexplode(array({', '.join(subsets)})) AS (subset, _inside)"
    )
    return exploded_df.filter("_inside").drop("_inside")


def class_sizes(df: DataFrame, subsets: Sequence[str]) -> np.ndarray:
    """Return row counts as an array of shape (n_subsets, n_classes)."""
    class_counts = np.zeros((len(subsets), class_count(df)), np.int64)
    for subset, label, count in (
        explode_subsets(df, subsets).groupBy("subset", "label").count().collect()
    ):
        class_counts[subset, label] = count
    return class_counts


def require_two_classes(class_counts: np.ndarray) -> None:
    """Raise `ValueError` if any training set (a row of `class_counts`) has fewer than two classes."""
    if (np.count_nonzero(class_counts, axis=-1) < 2).any():
        raise ValueError("the training rows must hold at least two classes")


class Model:
    """Base class for fitted models."""

    def transform(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the model's prediction for each row's `features` as `output_col`."""
        raise NotImplementedError

    def chance(self, df: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add the probability of class 1. For binary classifiers only."""
        return self.transform(df, output_col).withColumn(
            output_col, F.col(output_col)[1]
        )


class Learner:
    """An algorithm and its hyperparameters. Subclasses implement `fit`, or `fit_each` if fits can share data passes."""

    def fit(self, df: DataFrame) -> Model:
        """Fit on all the labelled rows."""
        return self.fit_each(df, [ALL_ROWS])[0]

    def fit_each(self, df: DataFrame, subsets: Sequence[str]) -> list[Model]:
        """Fit one model per subset, such as the training split of each fold."""
        return map_concurrently(
            df.sparkSession, lambda subset: self.fit(df.filter(subset)), subsets
        )


class FormulaModel(Model):
    """A classifier with closed-form class scores, converted to probabilities by softmax.

    Scoring is implemented both in SQL, to score a DataFrame on the JVM, and in NumPy, for tasks
    that evaluate many models on one batch.
    """

    @property
    def classes(self) -> int:
        """The number of classes."""
        raise NotImplementedError

    def scores(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the array of class scores."""
        raise NotImplementedError

    def score_matrix(self, features: np.ndarray) -> np.ndarray:
        """Return class scores as an array of shape (n_rows, n_classes)."""
        raise NotImplementedError

    def transform(self, df: DataFrame, output_col: str) -> DataFrame:
        return self.scores(df, output_col).withColumn(
            output_col, softmax(output_col, self.classes)
        )

"""Adapters that wrap Spark ML estimators as learners, and learners as Spark ML pipeline stages."""

import math
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.ml import Estimator, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldwise.functions.vectors import array_from_exprs
from foldwise.operators.learners import (
    Learner,
    Model,
    class_count,
    class_sizes,
    feature_width,
    require_two_classes,
)
from foldwise.operators.transforms import Transform
from foldwise.runtime import (
    cached,
    map_concurrently,
    reserve_storage,
    get_shared_dir,
    get_cache_budget,
)

# A fit runs many short jobs, so task count and rows per task both grow with the square root of the
# row count, between these bounds on rows per task.
_MIN_ROWS_PER_TASK = 1024
_MAX_ROWS_PER_TASK = 500_000
# Approximate per-row overhead of Spark ML's cache, excluding feature values.
_BYTES_PER_ROW = 128
# Up to this many one-hot indicators, a dense vector is much faster to build than a sparse one and barely larger.
_MAX_DENSE_LEVELS = 64


def _get_level_count(df: DataFrame) -> int:
    return df.schema["levels"].metadata.get("count", 0) if "levels" in df.columns else 0


def _assemble_feature_vector(df: DataFrame, num_levels: int) -> Column:
    """Build a vector of `features` followed by one-hot encoded `levels`; it is sparse if there are many levels."""
    if not num_levels:
        return array_to_vector("features")
    if num_levels <= _MAX_DENSE_LEVELS:
        indicators = array_from_exprs(
            f"double(array_contains(levels, {level}) IS TRUE)"
            for level in range(num_levels)
        )
        return array_to_vector(F.concat("features", indicators))
    num_features = feature_width(df)
    active_indices = f"transform(sort_array(filter(levels, level -> level < {num_levels})), level -> level + {num_features})"
    indices = f"sequence(0, {num_features - 1}) || {active_indices}"
    values = f"features || array_repeat(1D, size({active_indices}))"
    sparse_struct = F.expr(
        f"named_struct('type', 0, 'size', {num_features + num_levels}, 'indices', {indices}, 'values', {values})"
    )
    # Parsing the serialised form is the only way to build a sparse vector without leaving the JVM.
    return F.from_json(
        F.to_json(F.struct(sparse_struct.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )["vector"]


def _choose_partition_count(num_rows: int) -> int:
    return max(
        2,
        math.isqrt(num_rows // _MIN_ROWS_PER_TASK),
        -(-num_rows // _MAX_ROWS_PER_TASK),
    )


def _repartition_by_id(df: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition and sort by id for reproducibility, since Spark ML samples by partition and row position."""
    return df.repartition(num_partitions, "id").sortWithinPartitions("id")


def _build_training_df(df: DataFrame, label_metadata: dict) -> DataFrame:
    vector_metadata = {
        "ml_attr": {"num_attrs": feature_width(df) + _get_level_count(df)}
    }
    return df.select(
        _assemble_feature_vector(df, _get_level_count(df)).alias(
            "_vector", metadata=vector_metadata
        ),
        F.col("label").cast("double").alias("label", metadata=label_metadata),
    )


def _fit_with_reserved_storage(
    estimator: Estimator, training_df: DataFrame, num_rows: int
) -> Transformer:
    """Reserve storage for Spark ML's cached copy of the data, then fit, so concurrent fits do not cause spills."""
    num_features = training_df.schema["_vector"].metadata["ml_attr"]["num_attrs"]
    num_trees = (
        estimator.getOrDefault("numTrees") if estimator.hasParam("numTrees") else 1
    )
    spark = training_df.sparkSession
    num_bytes = num_rows * (_BYTES_PER_ROW + 4 * (num_features + num_trees))
    if estimator.hasParam("cacheNodeIds") and estimator.getOrDefault("cacheNodeIds"):
        # Node ids are cached per row and tree for three tree levels. This only saves time if it all fits in memory.
        bytes_with_node_ids = num_bytes + 3 * num_rows * (24 + 4 * num_trees)
        if bytes_with_node_ids <= get_cache_budget(spark):
            num_bytes = bytes_with_node_ids
        else:
            estimator.setCacheNodeIds(False)
    with reserve_storage(spark, num_bytes):
        return estimator.setFeaturesCol("_vector").fit(training_df)


@dataclass(frozen=True)
class SparkModel(Model):
    """A fitted Spark ML model that reads `_vector` and writes `_result`. `levels` is the one-hot indicator count."""

    fitted: Transformer
    gives_chances: bool
    levels: int = 0

    def transform(self, df, output):
        scored_df = self.fitted.transform(
            df.withColumn("_vector", _assemble_feature_vector(df, self.levels))
        )
        prediction = (
            vector_to_array("_result") if self.gives_chances else F.col("_result")
        )
        return scored_df.withColumn(output, prediction).drop("_vector", "_result")


class SparkClassifier(Learner):
    """Base class for probabilistic Spark ML classifiers. Subclasses implement `estimator`."""

    def estimator(self) -> Estimator:
        """Return a new estimator configured with this learner's settings."""
        raise NotImplementedError

    def fit_each(self, df, subsets):
        sizes = class_sizes(df, subsets)
        require_two_classes(sizes)
        max_rows = int(sizes.sum(axis=1).max())
        return fit_classifiers(
            df, [(self, subset, max_rows, Transform()) for subset in subsets]
        )


def fit_classifiers(
    df: DataFrame, fit_specs: Sequence[tuple[SparkClassifier, str, int, Transform]]
) -> list[Model]:
    """Fit one model per (learner, subset filter, subset row count, feature transform).

    Fits on similarly sized subsets share one shuffle of the input. Filters and feature transforms are
    applied after it, so neither individual folds nor expanded features are ever shuffled.
    """
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": class_count(df)}}

    def fit(fit_spec: tuple[SparkClassifier, str, int, Transform]) -> SparkModel:
        learner, subset, num_rows, preprocessor = fit_spec
        prepared_df = preprocessor.transform(
            repartitioned_dfs[_choose_partition_count(num_rows)].filter(subset)
        )
        fitted = _fit_with_reserved_storage(
            learner.estimator(),
            _build_training_df(prepared_df, label_metadata),
            num_rows,
        )
        fitted.setProbabilityCol("_result").setRawPredictionCol("").setPredictionCol("")
        return SparkModel(fitted, True, _get_level_count(df))

    # Spark ML only truncates the lineage of a long fit if a checkpoint directory is set.
    get_shared_dir(df.sparkSession)
    with ExitStack() as stack:
        partition_counts = {
            _choose_partition_count(num_rows) for _, _, num_rows, _ in fit_specs
        }
        repartitioned_dfs = {
            count: stack.enter_context(cached(_repartition_by_id(df, count)))
            for count in partition_counts
        }
        return map_concurrently(df.sparkSession, fit, fit_specs)


class SparkRegressor(Learner):
    """Base class for Spark ML regressors. Subclasses implement `estimator`."""

    def estimator(self) -> Estimator:
        """Return a new estimator configured with this learner's settings."""
        raise NotImplementedError

    def fit(self, df):
        num_rows = df.count()
        if not num_rows:
            raise ValueError("there are no rows to fit on")
        training_df = _build_training_df(
            _repartition_by_id(df, _choose_partition_count(num_rows)), {}
        )
        fitted = _fit_with_reserved_storage(
            self.estimator().setPredictionCol("_result"), training_df, num_rows
        )
        return SparkModel(fitted, False, _get_level_count(df))


class ModelStage(Transformer):
    """A pipeline stage that adds a fitted model's predictions as the column `output`."""

    def __init__(self, model: Model, output: str):
        super().__init__()
        self.model, self.output = model, output

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.model.transform(dataset, self.output)


class LearnerStage(Estimator):
    """A pipeline stage that fits a learner, so downstream stages can use its predictions as a feature."""

    def __init__(self, learner: Learner, output: str):
        super().__init__()
        self.learner, self.output = learner, output

    def _fit(self, dataset: DataFrame) -> ModelStage:
        return ModelStage(self.learner.fit(dataset), self.output)

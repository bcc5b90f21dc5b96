"""Jobs that train on the rows before the cutoff and predict demand for the holdout rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators.learners import (
    ALL_ROWS,
    Learner,
    to_labelled_features,
    assemble_features,
)
from foldwise.operators.neighbours import NeighbourMean
from foldwise.operators.regression import ElasticNet, LeastSquares, RobustRegression
from foldwise.operators.sparse import (
    SparseKMeans,
    SparseElasticNet,
    SparseHuber,
    SparseKNNRegressor,
)
from foldwise.operators.trees import (
    MIN_ROWS_PER_LEAF,
    BoostedRegression,
    RegressionForest,
    RegressionTree,
)
from foldwise.operators.validation import fit_learners, with_model_outputs
from foldwise.plans.demand.features import fit_mixed_features
from foldwise.plans.demand.inputs import (
    CONTINUOUS_COLUMNS,
    CUTOFF_DATE,
    CATEGORICAL_COLUMNS,
    is_observed_before,
    elapsed_days,
    read_valid_observations,
)
from foldwise.runtime import (
    cached,
    checkpoint_to_shared_dir,
    repartition_small_input,
    run_concurrently,
)
from foldwise.sources.sinks import JobOutput
from foldwise.sources.tables import Source


def _build_tree_learners(rounds: int) -> dict[str, Learner]:
    forests = {
        "forest": RegressionForest(),
        "randomised": RegressionForest(bagged=False),
    }
    return {"tree": RegressionTree(), **forests, "boosted": BoostedRegression(rounds)}


def _load_train_holdout(
    spark: SparkSession, source: Source, cutoff: str, **derived_cols: Column
) -> Sequence[DataFrame]:
    """Load the training and holdout sets, with the continuous columns and any `derived_cols` as features."""
    observations_df = read_valid_observations(spark, source).withColumns(derived_cols)
    features_df = to_labelled_features(
        observations_df,
        "obs_id",
        [*CONTINUOUS_COLUMNS, *derived_cols],
        "demand",
        "observed_at",
    )
    return [
        features_df.filter(split_filter).drop("observed_at")
        for split_filter in (is_observed_before(cutoff), ~is_observed_before(cutoff))
    ]


def _fit_predict_linear(
    spark: SparkSession, source: Source, cutoff: str, learner: Learner
) -> DataFrame:
    train_df, holdout_df = _load_train_holdout(
        spark, source, cutoff, days=elapsed_days()
    )
    with cached(train_df) as cached_train_df:
        model = learner.fit(cached_train_df)
    return model.transform(holdout_df, "prediction").selectExpr(
        "id AS obs_id", "label AS demand", "prediction"
    )


def linear_regression(
    spark: SparkSession, source: Source, *, cutoff: str = CUTOFF_DATE
) -> DataFrame:
    """Predict demand with least squares regression on the continuous columns and time."""
    return _fit_predict_linear(spark, source, cutoff, LeastSquares())


def elastic_net_regression(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: str = CUTOFF_DATE,
    lasso: float = 0.5,
    ridge: float = 0.5,
) -> DataFrame:
    """Predict demand from the standardised continuous columns and time, with lasso and ridge penalties."""
    return _fit_predict_linear(spark, source, cutoff, ElasticNet(lasso, ridge))


def robust_regression(
    spark: SparkSession, source: Source, *, cutoff: str = CUTOFF_DATE
) -> DataFrame:
    """Predict demand with a linear model that is robust to outliers in the training labels."""
    return _fit_predict_linear(spark, source, cutoff, RobustRegression())


def knn_regression(
    spark: SparkSession, source: Source, *, cutoff: str = CUTOFF_DATE, k: int = 5
) -> DataFrame:
    """Predict demand as the mean of the k training rows with the most similar weather readings."""
    train_df, holdout_df = _load_train_holdout(spark, source, cutoff)
    model = NeighbourMean(k).fit(train_df)
    return model.join.attach(repartition_small_input(holdout_df)).select(
        F.col("id").alias("obs_id"),
        model.verdict("neighbours", k).alias("prediction"),
        F.expr("get(neighbours, 0).id AS nearest_id"),
        F.expr("try_element_at(neighbours, -1).distance AS last_distance"),
    )


def tree_regressors(
    spark: SparkSession, source: Source, *, cutoff: str = CUTOFF_DATE, rounds: int = 10
) -> DataFrame:
    """Predict demand from the continuous columns and the hour of day with each of four tree-based models."""
    train_df, holdout_df = _load_train_holdout(
        spark, source, cutoff, hour=F.hour("observed_at")
    )
    with cached(train_df) as cached_train_df:
        (models,) = fit_learners(
            cached_train_df, _build_tree_learners(rounds), [ALL_ROWS]
        )
    predictions_df = with_model_outputs(holdout_df, models).unpivot(
        ["id", "label"], list(models), "model", "prediction"
    )
    return predictions_df.selectExpr(
        "id AS obs_id", "model", "label AS demand", "prediction"
    )


def regression_stack(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    cutoff: str = CUTOFF_DATE,
    rounds: int = 10,
) -> DataFrame:
    """Predict demand by stacking a k-NN meta-model on eight base models trained on the mixed features.

    Base model outputs are written to `model_outputs`, one column per model. Boosting runs for `rounds` iterations.
    """
    sparse_learners = {
        "neighbours": SparseKNNRegressor(len(CATEGORICAL_COLUMNS)),
        "robust": SparseHuber(),
        "elastic_net": SparseElasticNet(),
        "cluster": SparseKMeans(),
    }
    with cached(
        repartition_small_input(
            read_valid_observations(spark, source, *CATEGORICAL_COLUMNS)
        )
    ) as observations_df:
        encoder = fit_mixed_features(observations_df.filter(is_observed_before(cutoff)))
        encoded_df = encoder.transform(observations_df, "obs_id").withColumnsRenamed(
            {"obs_id": "id", "demand": "label"}
        )
        features_df = checkpoint_to_shared_dir(
            encoded_df.select(
                "id",
                "features",
                "levels",
                "label",
                is_observed_before(cutoff).alias("trains"),
            )
        )
    with cached(features_df.filter("trains")) as train_df:
        # Trees store rows densely and cannot split on a category smaller than the minimum leaf size, so omit those.
        tree_train_df = train_df.withMetadata(
            "levels",
            {"count": encoder.levels.filter(f"count >= {MIN_ROWS_PER_LEAF}").count()},
        )
        (tree_models,), (sparse_models,) = run_concurrently(
            spark,
            lambda: fit_learners(
                tree_train_df, _build_tree_learners(rounds), [ALL_ROWS]
            ),
            lambda: fit_learners(train_df, sparse_learners, [ALL_ROWS]),
        )
    base_models = tree_models | sparse_models
    outputs_df = JobOutput(spark, output).table(
        "model_outputs",
        with_model_outputs(features_df, base_models).drop("features", "levels"),
    )
    stacked_df = outputs_df.select(
        "id", assemble_features(list(base_models)), "label", "trains"
    )
    meta_model = NeighbourMean(5).fit(stacked_df.filter("trains"))
    predictions_df = meta_model.transform(stacked_df.filter("NOT trains"), "prediction")
    return predictions_df.selectExpr("id AS obs_id", "label AS demand", "prediction")

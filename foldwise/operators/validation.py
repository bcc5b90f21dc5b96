"""Cross-validation of any learner on labelled data with a `fold` column."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from statistics import fmean, pstdev

from pyspark.sql import Column, DataFrame

from foldwise.operators.learners import Learner, Model
from foldwise.runtime import map_concurrently


def train_fold_filters(n_folds: int) -> list[str]:
    """Return one SQL predicate per fold that selects its training rows, i.e. all other folds."""
    return [f"fold != {fold}" for fold in range(n_folds)]


def validation_fold_filters(n_folds: int) -> list[str]:
    """Return one SQL predicate per fold that selects its validation rows."""
    return [f"fold = {fold}" for fold in range(n_folds)]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)


def fit_learners(
    df: DataFrame, learners: Mapping[str, Learner], subsets: Sequence[str]
) -> list[dict[str, Model]]:
    """Fit all learners concurrently and return a name-to-model mapping for each subset."""
    models_by_learner = map_concurrently(
        df.sparkSession,
        lambda learner: learner.fit_each(df, subsets),
        learners.values(),
    )
    return [dict(zip(learners, models)) for models in zip(*models_by_learner)]


def with_model_outputs(df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Add each model's output as a column named after the model, for use as a downstream model's feature."""
    return reduce(
        lambda scored_df, name: models[name].transform(scored_df, name), models, df
    )


def with_probabilities(df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Add each binary classifier's class 1 probability as a column named after the model."""
    return reduce(
        lambda scored_df, name: models[name].chance(scored_df, name), models, df
    )


def predict_out_of_fold(
    df: DataFrame, learners: Mapping[str, Learner], n_folds: int
) -> DataFrame:
    """Return one row per input row and `model`, with the out-of-fold prediction in `result`."""
    models_by_fold = fit_learners(df, learners, train_fold_filters(n_folds))
    scored_df = union_all(
        with_model_outputs(df.filter(fold_filter), models)
        for fold_filter, models in zip(validation_fold_filters(n_folds), models_by_fold)
    )
    return scored_df.unpivot(df.columns, list(learners), "model", "result")


def cross_validate(
    df: DataFrame, learners: Mapping[str, Learner], n_folds: int, **metrics: Column
) -> DataFrame:
    """Compute the named metrics per `model` and `fold`. Each metric is an aggregate over `label` and `result`."""
    metric_cols = (metric.alias(name) for name, metric in metrics.items())
    return (
        predict_out_of_fold(df, learners, n_folds)
        .groupBy("model", "fold")
        .agg(*metric_cols)
    )


def summarize_fold_scores(scores: Sequence[float]) -> tuple[float, float]:
    """Return the unweighted mean and population standard deviation of the non-null fold scores."""
    non_null_scores = [score for score in scores if score is not None]
    return fmean(non_null_scores), pstdev(non_null_scores)

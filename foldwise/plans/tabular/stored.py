"""Train and save a model in one run, then load it to score new rows in another."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators.export import load_classifier, save_model
from foldwise.operators.learners import to_labelled_features
from foldwise.operators.linear import Logistic
from foldwise.operators.recipes import Recipe
from foldwise.plans.tabular.inputs import FeatureTables
from foldwise.runtime import repartition_small_input, staged
from foldwise.sources.files import Location
from foldwise.sources.ingest import line_status
from foldwise.sources.sinks import JobOutput
from foldwise.sources.tables import DEFAULT_FEATURES, Inputs, Source, read_raw_table


def train_and_save_model(source: Source, model_location: Location, chain: str) -> None:
    """Fit a chain of transforms and logistic regression on all valid training rows, and save them as one model."""
    tables = FeatureTables(model_location.spark, source)
    with tables.cached_training() as train_df:
        save_model(
            Recipe(chain, Logistic()).fit(train_df), model_location, tables.names
        )


def score_with_saved_model(
    source: Source, model_location: Location, job_output: JobOutput
) -> DataFrame:
    """Score `scoring_rows` with the saved model. The feature columns of CSV input default to the model's features."""
    (model, feature_names), inputs = load_classifier(model_location), Inputs.of(source)
    resolved_inputs = (
        replace(inputs, features=tuple(feature_names))
        if inputs.features == DEFAULT_FEATURES
        else inputs
    )
    raw_df = read_raw_table(model_location.spark, resolved_inputs, "scoring_rows")
    if missing_features := [
        name for name in feature_names if name not in raw_df.columns
    ]:
        raise ValueError(
            f"the scoring rows lack the model's features {missing_features}"
        )
    status_df = staged(raw_df.withColumn("status", line_status("t_id", feature_names)))
    quarantine_df = job_output.table("quarantine", status_df.filter("status != 'ok'"))
    predictions_df = model.chance(
        repartition_small_input(
            to_labelled_features(
                status_df.filter("status = 'ok'"), "t_id", feature_names
            )
        )
    )
    scores_df = job_output.table(
        "scores", predictions_df.select(F.col("id").alias("t_id"), "probability")
    )
    job_output.csv("submission", scores_df)
    return scores_df.unionByName(quarantine_df.select("t_id"), allowMissingColumns=True)


def stored_model_scoring(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    model: str | None = None,
    chain: str = "quadratic>min_max",
) -> DataFrame:
    """Score the unlabelled rows with a saved model and write `submission`, a CSV of `t_id,probability`.

    `model` is a directory saved by this job, `model_recipe_search`, `best_model_store` or another job. If it is set,
    no training rows are read. Otherwise, the transforms in `chain` and logistic regression are first fitted and saved
    under `model` in the job output. Invalid rows are written to `quarantine` and have a null probability in the result.
    """
    job_output = JobOutput(spark, output)
    model_location = Location(spark, model or job_output.path("model"))
    if not model:
        train_and_save_model(source, model_location, chain)
    return score_with_saved_model(source, model_location, job_output)

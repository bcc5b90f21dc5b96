"""Jobs that train on the labelled table, score the unlabelled one and write the result as CSV."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators.chunks import fit_chunk_members, predict_ensemble
from foldwise.operators.linear import Logistic
from foldwise.operators.recipes import RecipeModel
from foldwise.operators.splits import with_shuffle_key, with_stratified_folds
from foldwise.operators.transforms import fit_transform
from foldwise.plans.tabular.evaluation import rank_scalers, tune_logistic
from foldwise.plans.tabular.inputs import FeatureTables, null_if_incomplete
from foldwise.runtime import cached, repartition_small_input, run_concurrently
from foldwise.sources.sinks import JobOutput
from foldwise.sources.tables import Source


def logistic_submission(
    spark: SparkSession, source: Source, output: str | None = None, *, c: float = 1.0
) -> DataFrame:
    """Fit logistic regression and write `submission`, a CSV of `t_id,probability`.

    Invalid rows are written to the `quarantine` table. Invalid scoring rows have a null probability in the result.
    """
    tables = FeatureTables(spark, source)
    job_output = JobOutput(spark, output)
    scoring_df = tables.all_scoring
    with tables.cached_training() as train_df:
        model, _ = run_concurrently(
            spark,
            lambda: Logistic(c).fit(train_df),
            lambda: tables.quarantine(job_output),
        )
    scored_df = model.chance(scoring_df).withColumnRenamed("id", "t_id")
    job_output.csv(
        "submission", scored_df.filter("complete").select("t_id", "probability")
    )
    return scored_df.select("t_id", null_if_incomplete("probability"))


def tuned_submission(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    version: str = "1",
    folds: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Select a scaler, tune logistic regression on the scaled features, refit, and write `v<version>/submission`.

    The scaler scores, grid search results and quarantine table go in the same directory. Other versions are preserved.
    """
    if not re.fullmatch(r"[\w.-]+", str(version)):
        raise ValueError(
            f"a version may hold only letters, digits, '.', '_' and '-', not {version!r}"
        )
    tables = FeatureTables(spark, source)
    job_output = JobOutput(spark, JobOutput(spark, output).path(f"v{version}"))
    scoring_df = tables.all_scoring
    with cached(
        with_shuffle_key(repartition_small_input(tables.training), seed, "id")
    ) as train_df:
        scaler_scores_df, folds_df, _ = run_concurrently(
            spark,
            lambda: rank_scalers(train_df),
            lambda: with_stratified_folds(train_df, folds),
            lambda: tables.quarantine(job_output),
        )
        scaler_name = scaler_scores_df.filter("is_best").first().scaler
        scaler = fit_transform(train_df, scaler_name)
        grid_results_df = tune_logistic(scaler.transform(folds_df), folds)
        best_params = grid_results_df.filter("is_best").first()
        model = RecipeModel(
            scaler,
            Logistic(best_params.c, best_params.class_weight == "balanced").fit(
                scaler.transform(train_df)
            ),
        )
    scored_df = model.chance(scoring_df).withColumnRenamed("id", "t_id")
    run_concurrently(
        spark,
        lambda: job_output.csv(
            "submission", scored_df.filter("complete").select("t_id", "probability")
        ),
        lambda: job_output.csv("scaler_scores", scaler_scores_df.coalesce(1)),
        lambda: job_output.csv("grid_results", grid_results_df.coalesce(1)),
    )
    selected_params = {
        "scaler": scaler_name,
        "c": best_params.c,
        "class_weight": best_params.class_weight,
    }
    param_cols = (F.lit(value).alias(name) for name, value in selected_params.items())
    return scored_df.select("t_id", null_if_incomplete("probability"), *param_cols)


def _build_ensemble_submission(
    tables: FeatureTables, job_output: JobOutput, chunk_size: int, seed: int
) -> tuple[DataFrame, DataFrame, int]:
    """Fit and save one ensemble member per chunk, score by soft voting and write `submission`, a CSV of `0,1,t_id`."""
    scoring_df = tables.scoring
    members_df, _ = run_concurrently(
        tables.spark,
        lambda: job_output.table(
            "members", fit_chunk_members(tables.training, chunk_size, seed)
        ),
        lambda: tables.quarantine(job_output),
    )
    predictions_df, num_members = predict_ensemble(members_df, scoring_df)
    votes_df = job_output.table(
        "votes", predictions_df.selectExpr("id AS t_id", "1 - p1 AS p0", "p1")
    )
    job_output.csv("submission", votes_df.selectExpr("p0 AS `0`", "p1 AS `1`", "t_id"))
    return members_df, votes_df, num_members


def chunk_ensemble_submission(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    chunk_size: int = 15_000,
    seed: int = 42,
) -> DataFrame:
    """Select and calibrate one model per chunk, then score each row by unweighted soft voting.

    The `members` table reports each member's test log loss, and `quarantine` holds the invalid rows.
    Scoring cost is proportional to rows times members, so use a large `chunk_size` for large tables.
    """
    tables = FeatureTables(spark, source)
    _, votes_df, num_members = _build_ensemble_submission(
        tables, JobOutput(spark, output), chunk_size, seed
    )
    unscored_df = tables.all_scoring.filter("NOT complete").selectExpr("id AS t_id")
    return votes_df.unionByName(unscored_df, allowMissingColumns=True).withColumn(
        "n_members", F.lit(num_members).cast("bigint")
    )


def chunk_member_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    chunk_size: int = 1000,
    seed: int = 42,
) -> DataFrame:
    """Fit and apply an ensemble over many small chunks, and report each member and whether it could be calibrated."""
    members_df, _, _ = _build_ensemble_submission(
        FeatureTables(spark, source), JobOutput(spark, output), chunk_size, seed
    )
    return members_df.drop("coefficients", "sigmoid")

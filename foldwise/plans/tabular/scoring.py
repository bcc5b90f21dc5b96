"""Jobs that fit a single model type on the training table and apply it to the scoring table."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.numeric import predicted_label
from foldwise.functions.vectors import element_exprs, sum_sql
from foldwise.operators.bayes import GaussianBayes
from foldwise.operators.calibration import calibrate_across_folds, fit_global_sigmoid
from foldwise.operators.learners import ALL_ROWS, class_sizes, require_two_classes
from foldwise.operators.linear import Logistic
from foldwise.operators.moments import compute_summaries
from foldwise.operators.neighbours import NeighbourJoin, Search
from foldwise.operators.recipes import Recipe
from foldwise.operators.splits import with_stratified_folds
from foldwise.operators.transforms import Impute
from foldwise.operators.validation import train_fold_filters
from foldwise.operators.voting import VotingModel
from foldwise.plans.tabular.inputs import FeatureTables, null_if_incomplete
from foldwise.runtime import cached, repartition_small_input, run_concurrently
from foldwise.sources.tables import Source


def pca_logistic(
    spark: SparkSession, source: Source, *, components: int = 5
) -> DataFrame:
    """Project scoring rows onto the leading principal components and score the projections with logistic regression."""
    tables = FeatureTables(spark, source)
    with tables.cached_training() as train_df:
        pipeline_model = Recipe(f"pca:{components}", Logistic()).fit(train_df)
    scored_df = pipeline_model.model.chance(
        pipeline_model.preparation.transform(tables.all_scoring)
    )
    component_cols = [
        F.expr(f"if(complete, get(features, {index}), NULL) AS pc{index + 1}")
        for index in range(components)
    ]
    return scored_df.select(
        F.col("id").alias("t_id"), *component_cols, null_if_incomplete("probability")
    )


def gaussian_nb_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Fit Gaussian naive Bayes in a single aggregation and apply it to every scoring row."""
    tables = FeatureTables(spark, source)
    scored_df = GaussianBayes().fit(tables.training).chance(tables.all_scoring)
    probabilities_df = scored_df.select(
        F.col("id").alias("t_id"), null_if_incomplete("probability")
    )
    return probabilities_df.withColumn("prediction", predicted_label("probability"))


def nb_combiner(spark: SparkSession, source: Source, *, members: int = 3) -> DataFrame:
    """Impute missing values and score every row with the calibrated average of a naive Bayes ensemble.

    The labelled rows are split into `members + 1` stratified folds. The last fold is used for
    calibration; each member's training set excludes that fold and at most one other.
    """
    if members < 2:
        raise ValueError("it takes at least two members to combine")
    tables = FeatureTables(spark, source)
    with cached(
        repartition_small_input(tables.all_training.filter("label IN (0, 1)"))
    ) as labelled_df:
        require_two_classes(class_sizes(labelled_df, [ALL_ROWS]))
        (summary,), folds_df = run_concurrently(
            spark,
            lambda: compute_summaries(labelled_df),
            lambda: with_stratified_folds(labelled_df, members + 1),
        )
        imputer = Impute(np.nan_to_num(summary.mean))
        imputed_df = imputer.transform(folds_df)
        # Fold 0 contains both classes even for very small inputs, so every member trains on it.
        train_filters = [
            f"fold NOT IN ({members}, {fold})" for fold in range(1, members + 1)
        ]
        models = GaussianBayes().fit_each(imputed_df, train_filters)
        ensemble = VotingModel(
            {f"member{index}": model for index, model in enumerate(models)}, "soft"
        )
        calibrated_probability = fit_global_sigmoid(
            ensemble.chance(imputed_df.filter(f"fold = {members}"), "score")
        )
    missing_flags = [
        f"int((abs({element}) < double('inf')) IS NOT TRUE)"
        for element in element_exprs("features", len(tables.names))
    ]
    scoring_df = imputer.transform(
        tables.all_scoring.withColumn("n_imputed", F.expr(sum_sql(missing_flags)))
    )
    scored_df = ensemble.chance(scoring_df, "score")
    return scored_df.select(
        F.col("id").alias("t_id"),
        "n_imputed",
        calibrated_probability.alias("probability"),
    )


def cross_validated_calibration(
    spark: SparkSession, source: Source, *, folds: int = 3
) -> DataFrame:
    """Calibrate naive Bayes without a separate calibration set: fit and calibrate per fold, then average."""
    tables = FeatureTables(spark, source)
    with tables.folded(folds) as folds_df:
        fold_models = GaussianBayes().fit_each(folds_df, train_fold_filters(folds))
        probabilities_df = calibrate_across_folds(
            folds_df, fold_models, tables.scoring, ["sigmoid", "isotonic"]
        )
    return probabilities_df.selectExpr(
        "id AS t_id", "sigmoid[1] AS sigmoid_p", "isotonic[1] AS isotonic_p"
    )


def knn_classify(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each complete scoring row with exact 1-NN and 5-NN over the valid training rows."""
    tables = FeatureTables(spark, source)
    neighbours_df = NeighbourJoin(tables.training, Search(k=5, decimals=9)).attach(
        repartition_small_input(tables.scoring)
    )
    return neighbours_df.filter("size(neighbours) > 0").selectExpr(
        "id AS t_id",
        "get(neighbours, 0).id AS nearest_id",
        "get(neighbours, 0).distance AS nearest_distance",
        "int(get(neighbours, 0).label) AS label_1",
        "size(array_remove(neighbours.label, 0D)) AS positives_5",
        "int(2 * positives_5 > size(neighbours)) AS label_5",
    )


def nearest_neighbours_approx(
    spark: SparkSession, source: Source, *, k: int = 5, stretch: float = 1.5
) -> DataFrame:
    """Find each scoring row's approximate k nearest training rows, within `stretch` times the exact distances."""
    tables = FeatureTables(spark, source)
    neighbours_df = NeighbourJoin(
        tables.training, Search(k, decimals=14, stretch=stretch)
    ).attach(repartition_small_input(tables.scoring))
    return neighbours_df.select(
        "id", F.posexplode("neighbours").alias("place", "neighbour")
    ).selectExpr(
        "id AS t_id",
        "place + 1 AS neighbour_no",
        "neighbour.id AS row_id",
        "int(neighbour.label) AS target",
        "sqrt(neighbour.distance) AS distance",
    )

"""Jobs that scale, expand and impute features. Statistics are computed from the training table only."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.numeric import nested_literal, is_finite
from foldwise.operators.moments import approximate_quartiles
from foldwise.operators.transforms import (
    Normalize,
    QuadraticFeatures,
    fit_transform,
    fit_transforms,
)
from foldwise.plans.tabular.inputs import FeatureTables
from foldwise.runtime import create_local_df, repartition_small_input
from foldwise.sources.tables import Source


def feature_scaling(spark: SparkSession, source: Source) -> DataFrame:
    """Apply max-abs, min-max, robust and standard scaling to each feature of the scoring rows."""
    tables = FeatureTables(spark, source)
    scaler_names = ("max_abs", "min_max", "robust", "standard")
    scoring_df = tables.all_scoring
    for name, (scaler,) in fit_transforms(
        repartition_small_input(tables.all_training), scaler_names
    ).items():
        scoring_df = scaler.transform(scoring_df, name)
    values_df = tables.per_feature(scoring_df, "t_id", "features", *scaler_names)
    return values_df.select(
        "t_id",
        "feature",
        *(
            F.when(is_finite("features"), F.col(name)).alias(name)
            for name in scaler_names
        )
    )


def robust_scaler_approx(
    spark: SparkSession, source: Source, *, rank_error: float = 5e-4
) -> DataFrame:
    """Fit the robust scaler from approximate quartiles, in one pass and without sorting the table."""
    tables = FeatureTables(spark, source)
    quartile_rows = approximate_quartiles(
        repartition_small_input(tables.all_training), rank_error=rank_error
    ).collect()
    stats_by_feature = {row.feature: (row.n, row.quantiles) for row in quartile_rows}
    records = [
        (name, *stats_by_feature.get(index, (0, None)))
        for index, name in enumerate(tables.names)
    ]
    return create_local_df(
        spark, records, "feature string, n_values bigint, cuts array<double>"
    ).selectExpr(
        "feature",
        "n_values",
        "cuts[0] AS q25",
        "cuts[1] AS median",
        "cuts[2] AS q75",
        "if(cuts[2] = cuts[0], 1D, cuts[2] - cuts[0]) AS scale",
    )


def row_normalize(spark: SparkSession, source: Source) -> DataFrame:
    """Scale each complete training row to unit L1, L2 and maximum norm."""
    tables = FeatureTables(spark, source)
    norms = {"l1": "l1", "l2": "l2", "max_norm": "max"}
    train_df = repartition_small_input(tables.all_training.filter("complete"))
    for output_col, norm in norms.items():
        train_df = Normalize(norm).transform(train_df, output_col)
    return tables.per_feature(train_df, "row_id", *norms)


def polynomial_features(spark: SparkSession, source: Source) -> DataFrame:
    """Expand complete scoring rows to polynomial terms of degree up to two, returning raw and min-max scaled values."""
    tables = FeatureTables(spark, source)
    expansion = QuadraticFeatures()
    scaler = fit_transform(
        expansion.transform(
            repartition_small_input(tables.all_training.filter("complete"))
        ),
        "min_max",
    )
    terms = [
        {"i": i, "j": j, "low": low, "range": scale}
        for (i, j), low, scale in zip(
            expansion.pairs(len(tables.names)), scaler.shift, scaler.scale
        )
    ]
    exploded_df = repartition_small_input(tables.scoring).select(
        "*",
        F.inline(
            nested_literal(
                terms, "array<struct<i: int, j: int, low: double, range: double>>"
            )
        ),
    )
    return exploded_df.selectExpr(
        "id AS t_id",
        "i",
        "j",
        "if(i = 0, 1D, features[i - 1]) * if(j = 0, 1D, features[j - 1]) AS term_value",
        "if(isnan(low), NULL, (term_value - low) / range) AS scaled",
    )


def mean_impute(spark: SparkSession, source: Source) -> DataFrame:
    """Impute null, NaN and infinite values in the scoring rows with each feature's training mean."""
    tables = FeatureTables(spark, source)
    imputed_df = fit_transform(tables.all_training, "impute").transform(
        tables.all_scoring, "filled_value"
    )
    values_df = tables.per_feature(imputed_df, "t_id", "features", "filled_value")
    return values_df.select(
        "t_id", "feature", "filled_value", (~is_finite("features")).alias("imputed")
    )

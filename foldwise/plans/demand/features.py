"""Feature engineering jobs for the demand log. Jobs with a cutoff fit only on the rows before it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.numeric import all_finite, is_finite
from foldwise.operators.clustering import KMeans
from foldwise.operators.encoding import (
    MixedFeatures,
    Trend,
    multi_hot_encode,
    one_hot_encode,
)
from foldwise.operators.learners import to_labelled_features
from foldwise.operators.transforms import fit_transform
from foldwise.plans.demand.inputs import (
    CONTINUOUS_COLUMNS,
    CUTOFF_DATE,
    CATEGORICAL_COLUMNS,
    is_observed_before,
    elapsed_days,
    read_observations,
    read_valid_observations,
)
from foldwise.runtime import cached, create_local_df
from foldwise.sources.tables import Source, read_table


def factor_one_hot(
    spark: SparkSession, source: Source, *, cutoff: str = CUTOFF_DATE
) -> DataFrame:
    """One-hot encode weather and district as dense indicators over the categories seen in training."""
    train_df = read_table(spark, source, "demand_log").filter(
        is_observed_before(cutoff)
    )
    return one_hot_encode(
        train_df,
        read_observations(spark, source, *CATEGORICAL_COLUMNS),
        "obs_id",
        CATEGORICAL_COLUMNS,
    )


def tag_multi_hot(
    spark: SparkSession, source: Source, *, cutoff: str = CUTOFF_DATE
) -> DataFrame:
    """Multi-hot encode each row's tags as sparse indicators over the tags seen in training."""
    train_df = read_table(spark, source, "demand_log").filter(
        is_observed_before(cutoff)
    )
    return multi_hot_encode(
        train_df, read_observations(spark, source, "tags"), "obs_id", "tags"
    )


def growth_trend(
    spark: SparkSession, source: Source, *, cutoff: str = CUTOFF_DATE
) -> DataFrame:
    """Fit a linear trend of demand over time and return its value for each row as a growth feature."""
    observations_df = read_observations(spark, source, "demand")
    trend = Trend.fit(
        observations_df.filter(is_observed_before(cutoff) & is_finite("demand")),
        elapsed_days(),
        "demand",
    )
    slope = F.lit(trend.slope).cast("double")
    return observations_df.select(
        "obs_id", slope.alias("slope_per_day"), trend.at(elapsed_days()).alias("trend")
    )


def fit_mixed_features(train_df: DataFrame) -> MixedFeatures:
    """Fit the demand log's full feature set on valid training rows."""
    return MixedFeatures.fit(
        train_df,
        CONTINUOUS_COLUMNS,
        CATEGORICAL_COLUMNS,
        "observed_at",
        elapsed_days(),
        "demand",
    )


def mixed_feature_union(
    spark: SparkSession, source: Source, *, cutoff: str = CUTOFF_DATE
) -> DataFrame:
    """List each valid row's features: normalised continuous columns, one-hot categories, date parts and trend."""
    valid_df = read_valid_observations(spark, source, *CATEGORICAL_COLUMNS)
    return fit_mixed_features(valid_df.filter(is_observed_before(cutoff))).listed(
        valid_df, "obs_id"
    )


def cluster_feature(
    spark: SparkSession, source: Source, *, clusters: int = 2
) -> DataFrame:
    """Run k-means on the standardised continuous columns. Cluster 0 has the lowest temperature."""
    valid_df = read_observations(spark, source, *CONTINUOUS_COLUMNS).filter(
        all_finite(CONTINUOUS_COLUMNS)
    )
    with cached(
        to_labelled_features(valid_df, "obs_id", CONTINUOUS_COLUMNS)
    ) as features_df:
        if features_df.isEmpty():
            return create_local_df(
                spark, [], "obs_id bigint, cluster int, distance double"
            )
        scaled_df = fit_transform(features_df, "standard").transform(features_df)
        model = KMeans(clusters).fit(scaled_df)
    return model.assign(scaled_df, "cluster", "distance").selectExpr(
        "id AS obs_id", "cluster", "distance"
    )

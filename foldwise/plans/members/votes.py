"""Voting ensemble jobs. A model without a valid score for a row is excluded from that row's vote."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.losses import log_loss
from foldwise.operators.voting import TIE_DECIMALS, rank_weights, vote
from foldwise.plans.members.inputs import (
    MODEL_KEY,
    read_labelled_scores,
    read_valid_scores,
)
from foldwise.runtime import checkpoint_to_shared_dir, prepare_lookup_table
from foldwise.sources.tables import Source


def _vote_weight(favoured_prefix: str) -> Column:
    return F.when(F.col("model_name").startswith(favoured_prefix), 2).otherwise(1)


def hard_vote(
    spark: SparkSession,
    source: Source,
    *,
    favoured: str = "lr_",
    probabilities: bool = False
) -> DataFrame:
    """Take a weighted majority vote of the predicted labels. Models with the name prefix `favoured` get weight 2.

    Hard voting produces no probabilities, so `probabilities=True` raises an error.
    """
    votes_df = vote(
        read_valid_scores(spark, source),
        "row_id",
        "hard",
        _vote_weight(favoured),
        probabilities,
    )
    return votes_df.withColumns(
        {name: F.col(name).cast("int") for name in ("weight_0", "weight_1")}
    )


def soft_vote(
    spark: SparkSession, source: Source, *, favoured: str = "lr_"
) -> DataFrame:
    """Take the weighted mean of the predicted probabilities. Models with the name prefix `favoured` get weight 2."""
    votes_df = vote(
        read_valid_scores(spark, source),
        "row_id",
        "soft",
        _vote_weight(favoured),
        probabilities=True,
    )
    return votes_df.drop("total_weight")


def rank_weighted_vote(spark: SparkSession, source: Source) -> DataFrame:
    """Soft-vote with each model weighted by its log loss rank, where the worst model has weight 1."""
    loss = F.round(log_loss("label", "score"), TIE_DECIMALS).alias("loss")
    weights_df = rank_weights(
        checkpoint_to_shared_dir(
            read_labelled_scores(spark, source).groupBy(MODEL_KEY).agg(loss)
        ),
        "model_name",
    )
    weighted_scores_df = read_valid_scores(spark, source).join(
        prepare_lookup_table(weights_df), MODEL_KEY
    )
    votes_df = vote(
        weighted_scores_df, "row_id", "soft", F.col("weight"), probabilities=True
    )
    return votes_df.selectExpr(
        "row_id", "n_members", "total_weight", "p1 AS probability"
    )

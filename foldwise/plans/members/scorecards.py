"""Jobs that evaluate each model on its labelled scores."""

from pyspark.sql import DataFrame, SparkSession

from foldwise.operators.metrics import (
    approximate_auc,
    roc_curve,
    binary_classification_metrics,
)
from foldwise.plans.members.inputs import MODEL_KEY, read_labelled_scores
from foldwise.sources.tables import Source


def member_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each model's log loss, Brier score, accuracy and exact AUC."""
    return binary_classification_metrics(read_labelled_scores(spark, source), MODEL_KEY)


def member_roc_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each model's full ROC curve, with one point per distinct score."""
    return roc_curve(read_labelled_scores(spark, source), MODEL_KEY)


def member_auc_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each model's AUC to within 0.003 from quantile sketches, without sorting the scores."""
    return approximate_auc(read_labelled_scores(spark, source), MODEL_KEY)

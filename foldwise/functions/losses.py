"""Evaluation metrics as column expressions, so that a single groupBy can score any number of models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldwise.functions.numeric import clip, to_column

# Probabilities are clipped to [EPSILON, 1 - EPSILON] before taking the logarithm.
EPSILON = 1e-15
# Added to the Dice numerator and denominator so that two empty masks score 1.
DICE_SMOOTHING = 1.0


def log_loss_sum(
    n_positive: Column, n_negative: Column, probability: Column | str
) -> Column:
    """Compute the total log loss for counts of positive and negative rows that share one predicted probability."""
    clipped = clip(probability, EPSILON, 1 - EPSILON)
    return -(n_positive * F.log(clipped) + n_negative * F.log(1 - clipped))


def log_loss(label: Column | str, probability: Column | str) -> Column:
    """Aggregate function: return the mean binary log loss."""
    label = to_column(label)
    return F.avg(log_loss_sum(label, 1 - label, probability))


def prior_log_loss(positive_rate: Column) -> Column:
    """Compute the mean log loss of a baseline that always predicts the positive rate."""
    return log_loss_sum(positive_rate, 1 - positive_rate, positive_rate)


def multiclass_log_loss(label: Column | str, probabilities: Column | str) -> Column:
    """Aggregate function: return the mean of -ln(true class probability), after clipping and renormalising.

    A class unknown to the model gets the minimum probability, `EPSILON`.
    """
    clipped = F.transform(probabilities, lambda p: clip(p, EPSILON, 1 - EPSILON))
    total = F.aggregate(clipped, F.lit(0.0), lambda acc, p: acc + p)
    return F.avg(
        -F.log(F.coalesce(F.get(clipped, to_column(label)), F.lit(EPSILON)) / total)
    )


def brier_score(
    label: Column | str, probability: Column | str, positive_label: int | str = 1
) -> Column:
    """Aggregate function: return the mean squared error between the predicted probability and the outcome."""
    error = to_column(probability) - (to_column(label) == positive_label).cast("double")
    return F.avg(error * error)


def accuracy(label: Column | str, prediction: Column | str) -> Column:
    """Aggregate function: return the fraction of correct predictions."""
    return F.avg((to_column(label) == to_column(prediction)).cast("double"))


def dice_coefficient(intersection, truth_sum, predicted_sum):
    """Compute soft Dice from sum(truth * prediction), sum(truth) and sum(prediction), as columns or numbers."""
    return (2 * intersection + DICE_SMOOTHING) / (
        truth_sum + predicted_sum + DICE_SMOOTHING
    )

"""Jobs that fit a calibrator on each model's labelled scores and apply it to all of that model's valid scores."""

from pyspark.sql import DataFrame, SparkSession

from foldwise.operators.calibration import IsotonicCalibration, SigmoidCalibration
from foldwise.plans.members.inputs import (
    MODEL_KEY,
    read_labelled_scores,
    valid,
    read_valid_scores,
)
from foldwise.sources.sinks import JobOutput
from foldwise.sources.tables import Source, read_table

OUTPUT_COLUMNS = ("row_id", "model_name", "calibrated", "calibrated_probability")


def sigmoid_calibration(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Apply sigmoid calibration to each model that has both classes and at least two distinct scores.

    Other models keep their raw scores and are listed in the CSV `uncalibrated_models`.
    """
    calibration = SigmoidCalibration.fit(read_labelled_scores(spark, source), MODEL_KEY)
    models_df = (
        valid(read_table(spark, source, "member_scores")).select(MODEL_KEY).distinct()
    )
    JobOutput(spark, output).csv(
        "uncalibrated_models",
        models_df.join(calibration.parameters, MODEL_KEY, "left_anti"),
    )
    return calibration.transform(
        read_valid_scores(spark, source), "calibrated_probability"
    ).select(*OUTPUT_COLUMNS)


def isotonic_calibration(spark: SparkSession, source: Source) -> DataFrame:
    """Calibrate each model with an isotonic (non-decreasing) regression of the labels on its scores."""
    calibration = IsotonicCalibration.fit(
        read_labelled_scores(spark, source), MODEL_KEY
    )
    return calibration.transform(
        read_valid_scores(spark, source), "calibrated_probability"
    ).select(*OUTPUT_COLUMNS)

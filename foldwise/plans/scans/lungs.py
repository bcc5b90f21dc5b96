"""Jobs that segment the lungs in each slice and preprocess the slices using the lung masks."""

from pyspark.sql import DataFrame, SparkSession

from foldwise.functions.images import mask_area, mask_checksum
from foldwise.operators.lungs import renormalize_lungs, segment_lungs, with_crop_boxes
from foldwise.operators.slices import measure_slices
from foldwise.plans.scans.slices import OUTPUT_RANGE, all_slices
from foldwise.sources.sinks import JobOutput, write_if_requested
from foldwise.sources.tables import Source


def lung_segmentation(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Segment the lungs by thresholding, morphology and region filtering, and write the `lung_masks` table."""
    masks_df = JobOutput(spark, output).table(
        "lung_masks", segment_lungs(all_slices(spark, source))
    )
    return masks_df.withColumns(
        {"mask_area": mask_area("lungs"), "mask_checksum": mask_checksum("lungs")}
    ).drop("lungs")


def lung_crop_boxes(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a square bounding box around each slice's lungs, and flag slices whose box is too small to keep."""
    return with_crop_boxes(segment_lungs(all_slices(spark, source))).drop(
        "n_regions", "n_kept", "lungs"
    )


def lung_masked_renormalize(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Mask out the pixels outside the lungs, and z-score each slice using the statistics of its lung pixels."""
    segmented_df = segment_lungs(all_slices(spark, source), keep_image=True).drop(
        "n_regions", "n_kept"
    )
    return measure_slices(
        write_if_requested(
            renormalize_lungs(segmented_df), output, "renormalized_slices"
        ),
        OUTPUT_RANGE,
    )

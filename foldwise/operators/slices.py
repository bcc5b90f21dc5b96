"""Pixel intensity operators for DataFrames with one image slice per row.

Slices are small and independent, so these are narrow transformations with no shuffle: Spark
partitions the slices and each task processes them as NumPy arrays.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwise.functions.batches import to_list_array, to_numpy_vector
from foldwise.functions.images import IMAGE_SCHEMA
from foldwise.functions.raster import (
    box_means,
    encode_mask_runs,
    decode_mask_runs,
    resize,
)
from foldwise.operators.newton import expit

# Pixel lengths are specified for slices of this height and scaled to the actual height.
NOMINAL_HEIGHT = 512
# Start (inclusive) and stop (exclusive) of the centre window, for both rows and columns.
CENTRE_WINDOW = (100, 400)

# Limits how many decoded slices and results a task holds in memory at once.
_ROWS_PER_BATCH = 32


def scale_length(length: int, height: int) -> int:
    """Scale a nominal pixel length to a slice of the given height."""
    return length * height // NOMINAL_HEIGHT


def crop_centre_window(image: np.ndarray) -> np.ndarray:
    """Crop to the centre window, mostly lung and tissue. It is clipped to the image bounds and may be empty."""
    start, stop = (scale_length(edge, len(image)) for edge in CENTRE_WINDOW)
    return image[start:stop, start:stop]


def decode_slices(column: pa.Array) -> list:
    """Decode images, masks and `(height, width, pixels)` structs to NumPy arrays; pass other values through."""
    field_names = (
        [field.name for field in column.type] if pa.types.is_struct(column.type) else []
    )
    if field_names[:2] != ["height", "width"]:
        return column.to_pylist()

    def decode(value: pa.StructScalar) -> np.ndarray:
        shape = value["height"].as_py(), value["width"].as_py()
        if "data" in field_names:
            return np.frombuffer(
                value["data"].as_buffer(), value["dtype"].as_py()
            ).reshape(shape)
        if "runs" in field_names:
            return decode_mask_runs(
                np.column_stack(
                    [to_numpy_vector(child) for child in value["runs"].values.flatten()]
                ),
                *shape,
            )
        return to_numpy_vector(value["pixels"].values).reshape(shape)

    return [decode(value) if value.is_valid else None for value in column]


def _encode_run_lists(run_lists: Sequence[np.ndarray]) -> pa.Array:
    runs = np.concatenate([np.zeros((0, 3)), *run_lists]).astype(np.int32)
    run_structs = pa.StructArray.from_arrays(
        list(np.ascontiguousarray(runs.T)), ["row", "first_col", "last_col"]
    )
    return to_list_array(run_structs, [len(run_list) for run_list in run_lists])


def _encode_column(values: Sequence, arrow_type: pa.DataType) -> pa.Array:
    """Encode values to Arrow: arrays as images or masks, lists of runs as regions, and scalars unchanged."""
    if not pa.types.is_nested(arrow_type):
        return pa.array(values, arrow_type)
    null_mask = pa.array([value is None for value in values])
    if pa.types.is_list(arrow_type):
        region_lists = [regions or [] for regions in values]
        flat_regions = _encode_run_lists(
            [runs for regions in region_lists for runs in regions]
        )
        return to_list_array(
            flat_regions, [len(regions) for regions in region_lists], null_mask
        ).cast(arrow_type)
    arrays = [np.zeros((0, 0), bool) if value is None else value for value in values]
    children = [
        pa.array([array.shape[axis] for array in arrays], pa.int32()) for axis in (0, 1)
    ]
    if "runs" in arrow_type.names:
        children.append(
            _encode_run_lists([encode_mask_runs(array) for array in arrays]).cast(
                arrow_type["runs"].type
            )
        )
    else:
        children.append(pa.array([array.dtype.str for array in arrays]))
        children.append(pa.array([array.tobytes() for array in arrays]))
    return pa.StructArray.from_arrays(children, fields=list(arrow_type), mask=null_mask)


def map_slices(
    df: DataFrame,
    func: Callable,
    input_cols: Sequence[str],
    output_ddl: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Apply `func` to each row's `input_cols` and add the results as the columns of the schema `output_ddl`.

    `func` receives and returns images and masks as NumPy arrays. It returns a tuple with one value
    per output column, or None to set them all to null. Outputs replace columns of the same name.
    """
    output_schema = StructType.fromDDL(output_ddl)
    passthrough_fields = [
        field for field in df.schema if field.name not in {*drop, *output_schema.names}
    ]
    passthrough_cols = [field.name for field in passthrough_fields]
    output_fields = list(to_arrow_schema(output_schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _ROWS_PER_BATCH):
                sub_batch = batch.slice(offset, _ROWS_PER_BATCH)
                arguments = zip(
                    *(decode_slices(sub_batch[name]) for name in input_cols)
                )
                results = zip(
                    *(
                        func(*values) or (None,) * len(output_fields)
                        for values in arguments
                    )
                )
                columns = {
                    field.name: _encode_column(values, field.type)
                    for field, values in zip(output_fields, results)
                }
                yield pa.record_batch(
                    {name: sub_batch[name] for name in passthrough_cols} | columns
                )

    return df.mapInArrow(
        process_batches, StructType(passthrough_fields + output_schema.fields)
    )


def _weighted_checksum(
    image: np.ndarray, base_weight: int, row_weight: int, column_weight: int
):
    """Sum value * (base_weight + row_weight * row + column_weight * column) over all pixels; exact for integers."""
    row_sums = image.sum(axis=1)
    column_sums = image.sum(axis=0)
    row_terms = row_sums @ (base_weight + row_weight * np.arange(len(row_sums)))
    return row_terms + column_sums @ (column_weight * np.arange(len(column_sums)))


MEASURE_FUNCTIONS = {
    "size": np.size,
    "sum": np.sum,
    "mean": np.mean,
    "std": np.std,
    "min": np.min,
    "max": np.max,
    "abs_sum": lambda image: np.abs(image).sum(),
    "levels": lambda image: 1 + np.count_nonzero(np.diff(np.sort(image, axis=None))),
    "window_mean": lambda image: (
        crop_centre_window(image).mean() if crop_centre_window(image).size else None
    ),
    "checksum": lambda image: _weighted_checksum(image, 1, 1, 2),
    "abs_checksum": lambda image: _weighted_checksum(np.abs(image), 1, 1, 2),
    "xy_checksum": lambda image: _weighted_checksum(image, 1, 2, 1),
}


def _measure_image(
    image: np.ndarray | None, measures: Mapping[str, str]
) -> tuple | None:
    if image is None:
        return None
    upcast_image = image.astype(
        np.float64 if image.dtype.kind == "f" else np.int64, copy=False
    )
    return tuple(MEASURE_FUNCTIONS[name](upcast_image) for name in measures.values())


def measure_slices(
    df: DataFrame, measures: Mapping[str, str], image_col: str = "image"
) -> DataFrame:
    """Replace an image column with measurements; `measures` maps '<column> <type>' to a `MEASURE_FUNCTIONS` key."""
    return map_slices(
        df,
        lambda image: _measure_image(image, measures),
        [image_col],
        ", ".join(measures),
        drop=[image_col],
    )


def standardize_slices(slices_df: DataFrame) -> DataFrame:
    """Z-score each `image` and replace its minimum and maximum pixels with the centre window's mean.

    Those extremes are usually padding and clipped values. Also adds `fill_value` and `n_replaced`.
    All three columns are null for a constant slice or an empty window.
    """

    def standardize(image: np.ndarray) -> tuple | None:
        if image.min() == image.max() or not crop_centre_window(image).size:
            return None
        z_scores = (image - image.mean()) / image.std()
        fill_value = crop_centre_window(z_scores).mean()
        is_extreme = (image == image.min()) | (image == image.max())
        return np.where(is_extreme, fill_value, z_scores), fill_value, is_extreme.sum()

    return map_slices(
        slices_df,
        standardize,
        ["image"],
        f"image {IMAGE_SCHEMA}, fill_value double, n_replaced bigint",
    )


def normalize_range(image: np.ndarray) -> np.ndarray | None:
    """Return `(v - mean) / (max - min)` for each pixel, or None for an empty or constant image."""
    values = image.astype(np.float64)
    return (
        (values - values.mean()) / np.ptp(values)
        if values.size and np.ptp(values)
        else None
    )


def zoom_to_centre(slices_df: DataFrame) -> DataFrame:
    """Crop each `image` to its centre window, normalise its range and resample it to the original size."""

    def zoom(image: np.ndarray) -> tuple | None:
        crop = normalize_range(crop_centre_window(image))
        return None if crop is None else (resize(crop, image.shape),)

    return map_slices(slices_df, zoom, ["image"], f"image {IMAGE_SCHEMA}")


def quantize_slices(slices_df: DataFrame) -> DataFrame:
    """Min-max scale each `image` to the uint16 range, rounding half to even. A constant image becomes 0."""

    def quantize(image: np.ndarray) -> tuple:
        shifted = image.astype(np.float64) - float(image.min())
        return (np.rint(shifted * 65535 / (shifted.max() or 1)).astype(np.uint16),)

    return map_slices(slices_df, quantize, ["image"], f"image {IMAGE_SCHEMA}")


def compute_slice_moments(slices_df: DataFrame) -> DataFrame:
    """Replace each `image` with its pixel count `n`, `mean` and population standard deviation `std`."""
    return measure_slices(
        slices_df, {"n bigint": "size", "mean double": "mean", "std double": "std"}
    )


def compute_pooled_moments(moments_df: DataFrame) -> tuple[float | None, float | None]:
    """Pool `compute_slice_moments` output into the overall mean and population std; both are None if empty."""
    # Same-size slices have equal weight, so Spark's numerically stable variance can merge them.
    # There are few distinct sizes, so the result is safe to collect.
    by_size_df = moments_df.groupBy("n").agg(
        F.expr("sum(n)"), F.expr("avg(mean)"), F.expr("avg(std * std) + var_pop(mean)")
    )
    _, pixel_counts, means, variances = (
        np.array(sorted(by_size_df.collect())).reshape(-1, 4).T
    )
    if not len(pixel_counts):
        return None, None
    mean = means[0] + np.average(means - means[0], weights=pixel_counts)
    return float(mean), float(
        np.sqrt(np.average(variances + (means - mean) ** 2, weights=pixel_counts))
    )


def rescale_slices(slices_df: DataFrame, mean: float, std: float) -> DataFrame:
    """Map every pixel of each `image` to `(v - mean) / std`, dividing by 1 if `std` is 0."""
    return map_slices(
        slices_df,
        lambda image: ((image - mean) / (std or 1.0),),
        ["image"],
        f"image {IMAGE_SCHEMA}",
    )


def contrast_model(image: np.ndarray) -> np.ndarray:
    """Return nodule probabilities from a fixed rule: above 0.5 where the 3x3 mean is over 300 above the 9x9 mean."""
    local_mean, background_mean = box_means(image, [1, 4])
    return expit((local_mean - background_mean - 300) / 25)


def predict_masks(
    slices_df: DataFrame,
    model: Callable[[np.ndarray], np.ndarray],
    dtype: type = np.float32,
    measures: Mapping[str, str] | None = None,
    image_measures: Mapping[str, str] | None = None,
) -> DataFrame:
    """Replace each `image` with `predicted`, the per-pixel probabilities from `model`.

    `measures` are computed on the probabilities before the cast to `dtype`, and `image_measures` on the input image.
    """
    measures, image_measures = measures or {}, image_measures or {}

    def predict(image: np.ndarray) -> tuple:
        probabilities = model(image)
        if probabilities.shape != image.shape:
            raise ValueError(
                f"the model turned a slice of shape {image.shape} into one of shape {probabilities.shape}"
            )
        return (
            *_measure_image(image, image_measures),
            probabilities.astype(dtype),
            *_measure_image(probabilities, measures),
        )

    schema = ", ".join([*image_measures, f"predicted {IMAGE_SCHEMA}", *measures])
    return map_slices(slices_df, predict, ["image"], schema, drop=["image"])


def compute_mask_overlaps(
    df: DataFrame, truth_col: str = "mask", predicted_col: str = "predicted"
) -> DataFrame:
    """Replace the ground-truth and predicted masks with the Dice terms `overlap`, `truth_sum` and `predicted_sum`."""

    def compute_dice_terms(truth: np.ndarray, probabilities: np.ndarray) -> tuple:
        truth = truth.astype(np.float64)
        probabilities = probabilities.astype(np.float64)
        return (truth * probabilities).sum(), truth.sum(), probabilities.sum()

    schema = "overlap double, truth_sum double, predicted_sum double"
    return map_slices(
        df,
        compute_dice_terms,
        [truth_col, predicted_col],
        schema,
        drop=[truth_col, predicted_col],
    )

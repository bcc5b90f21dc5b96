"""Schemas for image and mask columns, and column expressions on masks.

An image is stored as its shape, its raw bytes in row-major order and a NumPy dtype such as '<i2' or '<f4',
so Spark handles it as a single value rather than per pixel. A mask is stored as its shape and a row-wise
run-length encoding, which is compact and can be built and measured in SQL.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

IMAGE_SCHEMA = "struct<height: int, width: int, dtype: string, data: binary>"
RUNS_SCHEMA = "array<struct<row: int, first_col: int, last_col: int>>"
MASK_SCHEMA = f"struct<height: int, width: int, runs: {RUNS_SCHEMA}>"
REGIONS_SCHEMA = f"array<{RUNS_SCHEMA}>"


def make_image_struct(data_sql: str) -> Column:
    """Build an `image` struct from the `height`, `width` and `dtype` columns and a SQL expression for the bytes."""
    return F.expr(f"struct(height, width, dtype, {data_sql} AS data)").alias("image")


def mask_area(mask: str) -> Column:
    """Count the foreground pixels in a mask."""
    return F.expr(
        f"aggregate({mask}.runs, 0L, (total, run) -> total + run.last_col - run.first_col + 1)"
    )


def mask_checksum(mask: str) -> Column:
    """Sum `row * width + column` over a mask's foreground pixels."""
    run_length = "(run.last_col - run.first_col + 1)"
    endpoint_sum = f"(2L * run.row * {mask}.width + run.first_col + run.last_col)"
    return F.expr(
        f"aggregate({mask}.runs, 0L, (total, run) -> total + ({run_length} * {endpoint_sum}) div 2)"
    )


def bounding_box(runs: Column) -> dict[str, Column]:
    """Return the minimal half-open bounding box of the runs; all bounds are null if there are no runs."""
    return {
        "min_row": F.array_min(runs["row"]),
        "min_col": F.array_min(runs["first_col"]),
        "max_row": F.array_max(runs["row"]) + 1,
        "max_col": F.array_max(runs["last_col"]) + 1,
    }


def square_bounding_box(runs: Column) -> dict[str, Column]:
    """Return the bounding box extended down or right into a square. It may exceed the image bounds."""
    box = bounding_box(runs)
    side = F.greatest(box["max_row"] - box["min_row"], box["max_col"] - box["min_col"])
    return box | {"max_row": box["min_row"] + side, "max_col": box["min_col"] + side}

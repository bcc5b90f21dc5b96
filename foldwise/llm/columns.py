"""Column expressions over full document text, evaluated in chunks to bound memory usage."""

from collections.abc import Callable, Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from foldwise.functions.batches import to_numpy_vector

# Intermediate arrays use tens of bytes per byte of text; this keeps task memory close to the Arrow batch size.
CHUNK_BYTES = 2**20

ColumnOrName = Column | str


def to_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def sanitize_text(text: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(to_column(text).cast("string")), F.lit(""))


def iter_chunk_slices(
    column: pa.Array, chunk_size: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices of a string or list column with about `chunk_size` bytes or elements. Rows are never split."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    end_offsets = np.cumsum(to_numpy_vector(length_fn(column).fill_null(0)))
    split_points = np.flatnonzero(np.diff(end_offsets // chunk_size)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(column)])
    )


def chunked_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_size: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF from `func`, which maps Arrow arrays to an array of the DDL type `return_type`.

    `func` is called once per chunk of rows, with chunks sized by its first argument.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[row_slice] for column in columns))
            for row_slice in iter_chunk_slices(columns[0], chunk_size)
        )
        combined = pa.concat_arrays([result.cast(arrow_type) for result in results])
        # Python workers are reused and would otherwise each retain their peak memory allocation.
        pa.default_memory_pool().release_unused()
        return combined

    return F.arrow_udf(apply_in_chunks, spark_type)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def with_expensive_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add or replace a column that is expensive to compute.

    The expression is wrapped in a generator so that the optimiser does not inline it into downstream filters.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def unique_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_work{suffix}") not in existing_names
    )


def replace_spans(
    texts: pa.Array, spans: pa.ListArray, replacement_fn: Callable[[dict], str]
) -> pa.Array:
    """Replace each span in each text with `replacement_fn(span)`. Return null for texts with no spans.

    `start` and `end` are code point offsets. Overlapping spans are merged and use the first span's replacement.
    """
    results = [None] * len(texts)
    for row_idx in np.flatnonzero(to_numpy_vector(pc.list_value_length(spans))):
        text = texts[row_idx].as_py()
        parts = []
        position = 0
        for span in sorted(
            spans[row_idx].as_py(), key=lambda span: (span["start"], -span["end"])
        ):
            if span["start"] >= position:
                parts += [text[position : span["start"]], replacement_fn(span)]
            position = max(position, span["end"])
        results[row_idx] = "".join([*parts, text[position:]])
    return pa.array(results, pa.large_string())

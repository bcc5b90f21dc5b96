"""Validation and slicing of MetaImage scans using native column expressions.

A scan is a row with a `path`, the `header` text and the raw `voxels`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.images import make_image_struct
from foldwise.functions.strings import sibling_path
from foldwise.runtime import (
    checkpoint_to_shared_dir,
    repartition_small_input,
    choose_partition_count,
)
from foldwise.sources.folders import list_files, with_file_bytes

SIZE_COLUMNS = ("width", "height", "depth")
ORIGIN_COLUMNS = ("origin_x", "origin_y", "origin_z")
SPACING_COLUMNS = ("spacing_x", "spacing_y", "spacing_z")
GEOMETRY_COLUMNS = SIZE_COLUMNS + ORIGIN_COLUMNS + SPACING_COLUMNS

_SLICE_BYTES_SQL = "2 * height * width"
EXPLODE_SLICES_SQL = "explode(sequence(0, depth - 1)) AS z"
_INTEGER_PATTERN = r"\+?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def _header_value_sql(key: str) -> str:
    """Return SQL that extracts the trimmed value from the header's last `key = value` line."""
    line_pattern = rf"(?md)^[^\S\n]*{key}[^\S\n]*=[^\S\n]*(.*?)[^\S\n]*$"
    return f"try_element_at(regexp_extract_all(header, r'{line_pattern}'), -1)"


def _header_triple_sql(key: str, pattern: str) -> str:
    """Return SQL that parses a header value as an array of three doubles, or null if it does not match."""
    match_sql = rf"regexp_extract({_header_value_sql(key)}, r'\A{pattern}\s+{pattern}\s+{pattern}\z', 0)"
    return rf"try_cast(split({match_sql}, r'\s+') AS array<double>)"


def parse_headers(scans_df: DataFrame) -> DataFrame:
    """Replace `header` with `status` ('ok', 'bad_header' or 'unsupported'), `GEOMETRY_COLUMNS` and `dtype`."""
    fields_sql = f"""
        {_header_triple_sql("DimSize", _INTEGER_PATTERN)} AS _sizes,
        {_header_triple_sql("Offset", _DECIMAL_PATTERN)} AS _origin,
        {_header_triple_sql("ElementSpacing", _DECIMAL_PATTERN)} AS _spacing,
        {_header_value_sql("ElementType")} <=> 'MET_SHORT' AND NOT {_header_value_sql("CompressedData")} <=> 'True' AS _plain,
        if({_header_value_sql("BinaryDataByteOrderMSB")} <=> 'True', '>i2', '<i2') AS dtype"""
    status_sql = """CASE
        WHEN (array_min(_sizes) > 0 AND array_min(_spacing) > 0 AND array_min(_origin) > double('-inf')
              AND array_max(_origin || _spacing) < double('inf')) IS NOT TRUE THEN 'bad_header'
        WHEN NOT _plain THEN 'unsupported'
        ELSE 'ok' END AS status"""
    passthrough_cols = [name for name in scans_df.columns if name != "header"]
    # Emit the fields through a generator so each is extracted once rather than re-evaluated in every filter.
    return scans_df.selectExpr(
        *passthrough_cols, f"inline(array(struct({fields_sql})))"
    ).selectExpr(
        *passthrough_cols,
        status_sql,
        *(
            f"try_cast(get(_sizes, {axis}) AS int) AS {name}"
            for axis, name in enumerate(SIZE_COLUMNS)
        ),
        *(
            f"get(_origin, {axis}) AS {name}"
            for axis, name in enumerate(ORIGIN_COLUMNS)
        ),
        *(
            f"get(_spacing, {axis}) AS {name}"
            for axis, name in enumerate(SPACING_COLUMNS)
        ),
        "dtype",
    )


def validate_voxel_length(volumes_df: DataFrame, n_bytes: str) -> DataFrame:
    """Change status 'ok' to 'bad_voxels' unless there are two bytes per voxel. `n_bytes` is a SQL expression."""
    length_matches = f"({n_bytes} = 2D * width * height * depth) IS TRUE"
    return volumes_df.withColumn(
        "status",
        F.expr(f"if(status = 'ok' AND NOT {length_matches}, 'bad_voxels', status)"),
    )


def filter_valid_scans(scans_df: DataFrame) -> DataFrame:
    """Return the scans with a valid header and voxel length, along with their geometry."""
    return (
        validate_voxel_length(parse_headers(scans_df), "length(voxels)")
        .filter("status = 'ok'")
        .drop("status")
    )


def extract_slice_image() -> Column:
    """Extract slice `z` from `voxels` as an image struct."""
    return make_image_struct(
        f"substring(voxels, z * {_SLICE_BYTES_SQL} + 1, {_SLICE_BYTES_SQL})"
    )


def explode_slices(volumes_df: DataFrame) -> DataFrame:
    """Explode valid volumes into one row per slice, with columns `path`, `z` and `image`."""
    return volumes_df.selectExpr("*", EXPLODE_SLICES_SQL).select(
        "path", "z", extract_slice_image()
    )


def extract_scan_slices(scans_df: DataFrame) -> DataFrame:
    """Return the slices of all valid scans, repartitioning small inputs for per-slice processing."""
    return repartition_small_input(
        explode_slices(filter_valid_scans(scans_df)), "path", "z"
    )


def repartition_slices(
    slice_index_df: DataFrame, index_col: str, n_bytes: str
) -> DataFrame:
    """Repartition slice metadata in small contiguous blocks, sorted so that each block is read sequentially."""
    (total_bytes,) = slice_index_df.selectExpr(f"sum({n_bytes})").first()
    partitioned_df = slice_index_df.repartition(
        choose_partition_count(slice_index_df.sparkSession, total_bytes or 0),
        "path",
        F.expr(f"{index_col} div 16"),
    )
    return partitioned_df.sortWithinPartitions("path", index_col)


def read_scan_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read each `.mhd` header and its matching `.raw` file. Return the volumes with their status, and the slices.

    Voxel files are validated using their listed length, and only those of valid scans are opened.
    Slices are read after repartitioning, so voxel data is never shuffled.
    """
    files_df = list_files(spark, folder, ".mhd", ".raw")
    header_files_df = files_df.filter("endswith(path, '.mhd')").repartition(
        choose_partition_count(spark), "path"
    )
    header_bytes_df = with_file_bytes(
        header_files_df, "header", folder, F.col("path"), "0", "length"
    )
    headers_df = parse_headers(
        header_bytes_df.selectExpr("path", "string(header) AS header")
    )
    lengths_df = files_df.filter("endswith(path, '.raw')").withColumn(
        "path", sibling_path("path", ".mhd")
    )
    volumes_df = checkpoint_to_shared_dir(
        validate_voxel_length(
            headers_df.join(lengths_df.hint("merge"), "path", "left"), "length"
        )
    )
    slice_index_df = volumes_df.filter("status = 'ok'").selectExpr(
        "path", "height", "width", "dtype", EXPLODE_SLICES_SQL
    )
    partitioned_df = repartition_slices(slice_index_df, "z", _SLICE_BYTES_SQL)
    offset_sql = f"bigint(z) * {_SLICE_BYTES_SQL}"
    slices_df = with_file_bytes(
        partitioned_df,
        "data",
        folder,
        sibling_path("path", ".raw"),
        offset_sql,
        _SLICE_BYTES_SQL,
    )
    return volumes_df, slices_df.select("path", "z", make_image_struct("data"))

"""Profiling helpers: previews, approximate distinct counts and histograms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from foldwise.runtime import checkpoint_to_shared_dir

# 2^16 HyperLogLog registers give a standard error of 0.4%.
SKETCH_BITS = 16


def preview(df: DataFrame, order_col: str, n: int = 5) -> list[Row]:
    """Return the first `n` rows by `order_col`. Only that column is fully scanned; the rest are read as needed."""
    first_keys = df.select(order_col).dropna().orderBy(order_col).limit(n).collect()
    return (
        df.filter(F.col(order_col) <= first_keys[-1][0])
        .orderBy(order_col)
        .limit(n)
        .collect()
        if first_keys
        else []
    )


def unpivot_ids(
    df: DataFrame, id_cols: Sequence[str], output_col: str, *keep_cols: str
) -> DataFrame:
    """Unpivot several id columns into one in a single scan. `side` is the index of the source column."""
    return df.select(
        F.posexplode(F.array(*id_cols)).alias("side", output_col), *keep_cols
    )


def approximate_distinct(
    df: DataFrame, id_cols: Sequence[str], overall_label: str
) -> DataFrame:
    """Count ids per column and overall, returning `side`, `n_values` and the HyperLogLog estimate `n_distinct`."""
    sketches_df = df.agg(
        F.array(*map(F.count, id_cols)).alias("counts"),
        F.array(*(F.hll_sketch_agg(name, SKETCH_BITS) for name in id_cols)).alias(
            "sketches"
        ),
    )

    def build_summary(side: str, indexes: Sequence[int]):
        # A merged sketch is estimated from its registers alone, so the result is independent of row order.
        merged = F.col("sketches")[indexes[0]]
        for index in indexes:
            merged = F.hll_union(merged, F.col("sketches")[index])
        count = sum(F.col("counts")[index] for index in indexes)
        estimate = F.hll_sketch_estimate(merged)
        return F.struct(
            F.lit(side).alias("side"),
            count.alias("n_values"),
            estimate.alias("n_distinct"),
        )

    summaries = [build_summary(name, [index]) for index, name in enumerate(id_cols)]
    return sketches_df.select(
        F.inline(F.array(*summaries, build_summary(overall_label, range(len(id_cols)))))
    )


def integer_histogram(df: DataFrame, value_col: str, num_bins: int) -> DataFrame:
    """Compute an equal-width histogram of an integer column: `bin`, `lower_edge`, `upper_edge`, `n`.

    Empty bins are included, and the last bin includes its upper edge. A constant column yields one
    bin and an empty column yields none.
    """
    counts_df = checkpoint_to_shared_dir(
        df.groupBy(F.col(value_col).alias("value")).agg(F.count("*").alias("n"))
    )
    low, high = counts_df.agg(F.min("value"), F.max("value")).first()
    if low is None:
        low = high = num_bins = 0
    elif low == high:
        num_bins = 1
    binned_df = counts_df.selectExpr(
        f"least(({num_bins} * (value - {low})) div {max(high - low, 1)}, {num_bins - 1}) AS bin",
        "n",
    )
    all_bins_df = df.sparkSession.range(num_bins, numPartitions=1).selectExpr(
        "id AS bin", "0L AS n"
    )
    return (
        binned_df.union(all_bins_df)
        .groupBy("bin")
        .agg(F.sum("n").alias("n"))
        .selectExpr(
            "int(bin) AS bin",
            f"{low} + bin * {high - low} / {max(num_bins, 1)} AS lower_edge",
            f"{low} + (bin + 1) * {high - low} / {max(num_bins, 1)} AS upper_edge",
            "n",
        )
    )

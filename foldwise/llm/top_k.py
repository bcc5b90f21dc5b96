"""Exact top-k inner product search, implemented as a Voronoi k-nearest-neighbour join (Lu et al. 2012).

Candidates are augmented with one extra coordinate that equalises their norms, then all vectors are scaled onto the
unit sphere. There a larger inner product means a smaller distance, so the triangle inequality can prune the search.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.batches import to_numpy_vector
from foldwise.llm.arrays import flatten_lists
from foldwise.llm.columns import (
    ColumnOrName,
    to_struct_array,
    with_expensive_column,
    chunked_udf,
)
from foldwise.llm.training import scatter_add_rows, hash_sample
from foldwise.runtime import prepare_lookup_table, staged

_BLOCK_KEYS = ("group", "block_row", "block_column")
_RESULT_SCHEMA = "query_id bigint, id bigint, score bigint"
# Slack for the pruning bounds, far larger than the rounding error of a distance on the unit sphere.
_BOUND_TOLERANCE = 1e-5
_SAMPLE_ROWS_PER_PIVOT, _LLOYD_STEPS = 20, 5
_SCORE_BATCH_SIZE = 2**21


def quantize(vector: ColumnOrName, scale: int = 1024) -> Column:
    """Quantise each component to floor(scale * x). Null and non-finite components become null."""

    def quantize_component(value: Column) -> Column:
        value = value.cast("double")
        return F.when(F.abs(value) < math.inf, F.floor(value * scale))

    return F.transform(vector, quantize_component)


def _clean_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.selectExpr(
        "bigint(id) AS id", "cast(vector AS array<bigint>) AS vector"
    )
    valid_df = typed_df.filter(
        "id IS NOT NULL AND forall(vector, component -> component IS NOT NULL)"
    )
    return valid_df.groupBy("id").agg(F.max("vector").alias("vector"))


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    values, offsets = flatten_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1)
    )
    return np.sqrt(np.maximum(squared_distances, 0))


@dataclass(frozen=True)
class _SphereProjection:
    """Projects vectors onto the unit sphere, given the candidates' maximum dimension (`width`) and norm (`length`)."""

    width: int
    length: float

    def points(self, vectors: pa.Array, are_queries: bool) -> np.ndarray:
        matrix = _to_padded_matrix(vectors, self.width).astype(np.float64)
        norms = np.linalg.norm(matrix, axis=1, keepdims=True)
        if are_queries:
            return np.hstack([matrix / np.maximum(norms, 1), np.zeros_like(norms)])
        return np.hstack(
            [
                matrix / self.length,
                np.sqrt(np.maximum(1 - (norms / self.length) ** 2, 0)),
            ]
        )

    def pivots(self, sample: pa.Array, count: int) -> np.ndarray:
        points = self.points(sample, are_queries=False)
        pivots = points[
            np.sort(np.unique(points, axis=0, return_index=True)[1])[:count]
        ]
        for _ in range(_LLOYD_STEPS):
            chunks = np.array_split(points, _SAMPLE_ROWS_PER_PIVOT)
            cells = np.concatenate(
                [_pairwise_distances(chunk, pivots).argmin(axis=1) for chunk in chunks]
            )
            sums = np.zeros_like(pivots)
            sizes = np.bincount(cells, minlength=len(pivots))
            scatter_add_rows(sums, cells, points)
            pivots = sums[sizes > 0] / sizes[sizes > 0, None]
        return pivots

    def in_cells(
        self, df: DataFrame, pivots: np.ndarray, are_queries: bool
    ) -> DataFrame:
        """Assign each row to the Voronoi `cell` of its nearest pivot and add its `distance` to that pivot."""

        def find_nearest_pivot(vectors: pa.Array) -> pa.StructArray:
            distances = _pairwise_distances(self.points(vectors, are_queries), pivots)
            return to_struct_array(
                cell=distances.argmin(axis=1), distance=distances.min(axis=1)
            )

        assignment = chunked_udf(
            find_nearest_pivot, "struct<cell:int,distance:double>", 2**17
        )("vector")
        return staged(
            with_expensive_column(df, "place", assignment).select(
                "id", "vector", "place.*"
            )
        )


def _compute_cell_stats(df: DataFrame, num_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row count and radius of each cell."""
    stats = df.groupBy("cell").agg(F.count("*"), F.max("distance")).toArrow()
    (cell, count, radius), counts, radii = (
        map(to_numpy_vector, stats.columns),
        np.zeros(num_cells, np.int64),
        np.zeros(num_cells),
    )
    counts[cell], radii[cell] = count, radius
    return counts, radii


def _group_query_cells(
    pivot_distances: np.ndarray, counts: np.ndarray, size: int
) -> np.ndarray:
    """Greedily combine neighbouring cells into groups of about `size` queries. Cells without queries get -1."""
    groups = np.full(len(counts), -1)
    for seed in np.flatnonzero(counts):
        if groups[seed] < 0:
            unassigned = np.flatnonzero((groups < 0) & (counts > 0))
            nearest = unassigned[
                np.argsort(pivot_distances[seed, unassigned], kind="stable")
            ]
            groups[[seed, *nearest[np.cumsum(counts[nearest]) <= size]]] = seed
    return groups


def route(
    queries: DataFrame,
    data: DataFrame,
    pivots: np.ndarray,
    witnesses: int,
    block_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Partition queries and their unpruned candidates into a grid of blocks for each `group` of cells.

    The candidates nearest each pivot give every cell a search radius, within which each of its queries has at least
    `witnesses` candidates. A candidate is replicated to a group only if it is far enough from its own pivot that it
    could fall within that radius.
    """
    spark = data.sparkSession
    pivot_distances = _pairwise_distances(pivots, pivots)
    (query_counts, query_radii), (data_counts, data_radii) = _compute_cell_stats(
        queries, len(pivots)
    ), _compute_cell_stats(data, len(pivots))
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("distance"))
    nearest = (
        data.select("cell", "distance", rank.alias("place"))
        .filter(F.col("place") <= witnesses)
        .toArrow()
    )
    cells = to_numpy_vector(nearest["cell"])
    distances = to_numpy_vector(nearest["distance"])
    kth = min(witnesses, len(cells)) - 1
    search_radii = query_radii + [
        np.partition(row[cells] + distances, kth)[kth] for row in pivot_distances
    ]
    lower_bounds = (
        pivot_distances - (query_radii + search_radii)[:, None] - _BOUND_TOLERANCE
    )

    groups, query_routes, data_routes, num_blocks = (
        _group_query_cells(pivot_distances, query_counts, block_rows),
        [],
        [],
        0,
    )
    # Use smaller candidate blocks when there are few candidates, so that every core gets work.
    candidate_rows = min(
        block_rows, data_counts.sum() // spark.sparkContext.defaultParallelism + 1
    )
    for group in np.unique(groups[groups >= 0]):
        query_cells = np.flatnonzero(groups == group)
        group_bounds = lower_bounds[query_cells].min(axis=0)
        data_cells = np.flatnonzero((data_counts > 0) & (data_radii >= group_bounds))
        height = -(-query_counts[query_cells].sum() // block_rows)
        width = -(-data_counts[data_cells].sum() // candidate_rows)
        num_blocks += int(height * width)
        for routes, cell_ids, bounds in (
            (query_routes, query_cells, 0 * group_bounds),
            (data_routes, data_cells, group_bounds),
        ):
            columns = np.broadcast_arrays(
                cell_ids, bounds[cell_ids], group, height, width
            )
            routes.append(
                pa.table(
                    [np.array(column) for column in columns],
                    ["cell", "least", "group", "height", "width"],
                )
            )

    def partition_by_block(
        df: DataFrame, routes: list[pa.Table], row_expr: str, column_expr: str
    ) -> DataFrame:
        table = pa.concat_tables(routes).combine_chunks()
        routed_df = df.join(
            prepare_lookup_table(spark.createDataFrame(table), len(table)), "cell"
        ).filter("distance >= least")
        blocks_df = routed_df.selectExpr(
            "group",
            f"{row_expr} AS block_row",
            f"{column_expr} AS block_column",
            "id",
            "vector",
        )
        return blocks_df.repartition(2 * num_blocks, *_BLOCK_KEYS)

    return (
        partition_by_block(
            queries,
            query_routes,
            "pmod(xxhash64(id), height)",
            "explode(sequence(0, width - 1))",
        ),
        partition_by_block(
            data,
            data_routes,
            "explode(sequence(0, height - 1))",
            "pmod(xxhash64(id), width)",
        ),
    )


def _search_block(
    queries: pa.Table, data: pa.Table, width: int, count: int
) -> pa.Table:
    """Return the top `count` candidates for each query within one block."""
    data = data.sort_by("id")
    left, right = _to_padded_matrix(queries["vector"], width), _to_padded_matrix(
        data["vector"], width
    )
    score_bound = math.prod(
        np.linalg.norm(matrix, axis=1).max(initial=0) for matrix in (left, right)
    )
    if score_bound >= 2**63:
        raise OverflowError(
            "inner products of these vectors may not fit into 64 bits; quantise them more coarsely"
        )
    if score_bound < 2**52:
        left, right = left.astype(np.float64), right.astype(np.float64)
    results = [np.empty((3, 0), np.int64)]
    count = min(count, len(right))
    query_ids = to_numpy_vector(queries["id"])
    ids = to_numpy_vector(data["id"])
    batch_size = _SCORE_BATCH_SIZE // (len(right) + 1) + 1
    for start in range(0, len(left) if count else 0, batch_size):
        scores = left[start : start + batch_size] @ right.T
        threshold = np.partition(scores, -count, axis=1)[:, [-count]]
        is_above = scores > threshold
        is_tied = scores == threshold
        remaining = count - is_above.sum(axis=1, keepdims=True)
        rows, columns = np.nonzero(
            is_above | is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= remaining)
        )
        results.append(
            np.stack(
                [
                    query_ids[start + rows],
                    ids[columns],
                    scores[rows, columns].astype(np.int64),
                ]
            )
        )
    return pa.table(list(np.hstack(results)), ["query_id", "id", "score"])


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    exclude_self: bool = True,
    max_pivots: int = 512,
    block_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Return each query's exact top `k` candidates by inner product, as `query_id`, `rank`, `id` and `score`.

    Both inputs need an integer `id` and an integer `vector`; see `quantize`. Ties go to the smaller id, and
    `exclude_self` skips the candidate with the same id as the query. Pivots are fitted on 20 sampled candidates per
    pivot and affect only performance. Each task holds about `block_bytes` of queries and the same amount of
    candidates, however many vectors are identical. Pruning works well on clustered vectors but has little effect on
    uniformly distributed high-dimensional ones.

    Rows with a null id, vector or component are dropped. Duplicate ids are deduplicated by keeping the maximum
    vector, and short vectors are zero-padded. If either input is empty, so is the result. Extra columns are
    ignored. The job fails if vector norms are large enough that a score could overflow 64 bits.
    """
    spark, data_df, queries_df = (
        candidates.sparkSession,
        staged(_clean_vectors(candidates)),
        staged(_clean_vectors(queries)),
    )
    norm_expr = "sqrt(aggregate(vector, 0D, (total, component) -> total + double(component) * component))"
    num_candidates, width, max_norm = data_df.selectExpr(
        "count(*)", "max(size(vector))", f"max({norm_expr})"
    ).first()
    if not num_candidates or k < 1 or queries_df.isEmpty():
        return spark.createDataFrame(
            [], "query_id bigint, rank int, id bigint, score bigint"
        )

    projection = _SphereProjection(width, max(max_norm, 1.0))
    num_pivots = min(math.isqrt(num_candidates), max_pivots)
    search_k = k + exclude_self
    sample_df = hash_sample(
        data_df, num_pivots * _SAMPLE_ROWS_PER_PIVOT, "id", total=num_candidates
    )
    pivots = projection.pivots(sample_df.toArrow()["vector"], num_pivots)
    queries_df, data_df = projection.in_cells(
        queries_df, pivots, are_queries=True
    ), projection.in_cells(data_df, pivots, are_queries=False)
    block_rows = max(block_bytes // (8 * max(width, 1)), 1)
    left, right = (
        df.groupBy(*_BLOCK_KEYS)
        for df in route(queries_df, data_df, pivots, search_k, block_rows)
    )
    scores_df = left.cogroup(right).applyInArrow(
        lambda query_block, data_block: _search_block(
            query_block, data_block, width, search_k
        ),
        _RESULT_SCHEMA,
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    filtered_df = scores_df.filter("query_id != id") if exclude_self else scores_df
    return filtered_df.select("query_id", rank.alias("rank"), "id", "score").filter(
        F.col("rank") <= k
    )

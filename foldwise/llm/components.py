"""Distributed connected components, computed without collecting the graph to the driver."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.batches import to_numpy_vector
from foldwise.operators.lookups import salted_lookup_join
from foldwise.runtime import staged

EDGE_SCHEMA = "node bigint, root bigint"
# Number of edges a task buffers before contracting them.
LINKS_AT_ONCE = 500_000


def to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Map a 2 x n edge array to one edge from each non-root node to its component's smallest node, sorted by node."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]


def _contract_edges(edges_df: DataFrame) -> DataFrame:
    """Partition and sort edges by node, then contract each task's buffered edges into star graphs."""
    buffer_limit = LINKS_AT_ONCE

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(
                np.stack(
                    [to_numpy_vector(batch["node"]), to_numpy_vector(batch["root"])]
                )
            )
            if sum(chunk.shape[1] for chunk in buffer) >= buffer_limit:
                star_edges = to_star_edges(np.hstack(buffer))
                # Carry over the last node's edge, since that node may have more edges in the next batch.
                buffer = [star_edges[:, -1:]]
                yield pa.record_batch(list(star_edges[:, :-1]), ["node", "root"])
        if buffer:
            yield pa.record_batch(
                list(to_star_edges(np.hstack(buffer))), ["node", "root"]
            )

    return (
        edges_df.repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(contract_partition, EDGE_SCHEMA)
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root `node` to its component's smallest node, `root`. Input edges must have `root` < `node`.

    Alternates partition-local contraction with pointer jumping, based on the small-star and large-star steps of
    Kiveris et al. 2014. Edges are partitioned by their larger endpoint, so no component has to fit in one task.
    """
    while True:
        edges_df = staged(_contract_edges(edges_df))
        endpoints_df = edges_df.selectExpr(
            "stack(2, node, 1, 0, root, 0, 1) AS (vertex, leaves, arrives)"
        )
        if (
            endpoints_df.groupBy("vertex")
            .agg((F.sum("leaves") + F.max("arrives")).alias("n"))
            .filter("n > 1")
            .count()
            == 0
        ):
            return edges_df
        parents_df = edges_df.groupBy("node").agg(F.min("root")).toDF("root", "onward")
        joined_df = salted_lookup_join(edges_df, parents_df, "root", "node")
        edges_df = joined_df.select("node", F.coalesce("onward", "root").alias("root"))

"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_set, count, lit

from daytally.llm.frames import stored
from daytally.llm.workers import flatten_list_array, prepare_workers
from daytally.operators.keyed import lookup_join

EDGES_AT_ONCE = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component.

    Expects materialized edges with long columns `node` and `root`. Roots have no output row.
    Each iteration contracts the edges of each partition into stars, then applies pointer jumping.
    This halves path lengths without ever gathering a large component in a single task.
    """
    prepare_workers(edges.sparkSession)
    num_partitions = edges.count() // EDGES_AT_ONCE + 1
    adjacency = edges.select("node", array("root").alias("roots")).coalesce(
        num_partitions
    )
    while not _are_stars_disjoint(
        stars := stored(_merge_within_partitions(adjacency), "stars")
    ):
        parents = stars.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("next")
        )
        with_grandparents = lookup_join(stars, parents, ["root"], ["node"], "left")
        # Each merge gives a node at most one root; the next iteration must merge them together.
        roots = collect_set(coalesce("next", "root")).alias("roots")
        adjacency = with_grandparents.groupBy("node").agg(roots)
    return stars


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to its root, the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = parent != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parent[is_non_root]]


def _merge_within_partitions(edges: DataFrame) -> DataFrame:
    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes = roots = np.empty(0, np.int64)
        for batch in batches:
            batch_roots, offsets = flatten_list_array(batch["roots"])
            nodes = np.append(
                nodes, np.repeat(batch["node"].to_numpy(), np.diff(offsets))
            )
            roots = np.append(roots, batch_roots)
            if len(nodes) >= EDGES_AT_ONCE:
                yield pa.record_batch(
                    list(contract_to_stars(nodes, roots)), ["node", "root"]
                )
                nodes = roots = np.empty(0, np.int64)
        yield pa.record_batch(list(contract_to_stars(nodes, roots)), ["node", "root"])

    return edges.mapInArrow(merge_partition, "node long, root long")


def _are_stars_disjoint(stars: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a parent."""
    endpoints = stars.select("node", lit(1).alias("roots")).union(
        stars.select("root", lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("roots").alias("roots"), count("*").alias("ends")
    )
    return degrees.filter((col("roots") > 0) & (col("ends") > 1)).count() == 0

"""Near-duplicate detection for embeddings, using one HNSW index per shard.

Every vector is queried against every shard. Each task first measures recall against a brute-force
search and widens the beam until it meets the target. Matches are verified in double precision.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    exists,
    forall,
    greatest,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegerType

from daytally.functions.columns import explode_range
from daytally.llm.components import connected_components, contract_to_stars
from daytally.llm.frames import join_results, row_key, stored, materialize_with_ids
from daytally.llm.hnsw import DEGREE, MAX_FLOATS_PER_BATCH, Graph
from daytally.llm.workers import (
    to_list_array,
    flatten_list_array,
    lengths_to_offsets,
    prepare_workers,
)
from daytally.operators.keyed import lookup_join

AUDIT_SAMPLE_INTERVAL = 50
AUDIT_PROBES = 200
FLOAT32_TOLERANCE = 1e-3
_SEARCH_RESULT_SCHEMA = (
    "node long, root long, shard long, n_links long, beam long, recall double"
)


@dataclass(frozen=True)
class SearchSettings:
    """Search parameters. Each shard and query block holds at most about `task_floats` values."""

    threshold: float = 0.95
    least_recall: float = 0.99
    first_beam: int = 16
    least_shards: int = 4
    task_floats: int = 4_000_000


def cluster_embeddings(
    vectors: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Cluster rows (`vec_id`, `embedding`) linked by cosine similarity at or above the threshold.

    Adds `n_links`, `component_id` (the smallest `vec_id` in the component), `kept`, and the maximum
    `beam` and minimum measured `recall` across tasks. There are no false positives. Each pair is
    searched in both directions, so it is missed only if both searches miss it. Queries whose beam
    is saturated with matches fall back to a full shard scan, so cluster size is not limited.

    Vectors that are null, empty or zero, or contain a null or non-finite value, match nothing.
    Vectors of different dimensions never match. Rows with the same id but different vectors are
    treated separately; duplicate rows count once and get the same result. Null ids sort last.
    Empty input produces an empty result.
    """
    prepare_workers(vectors.sparkSession)
    key = row_key("vec_id", "embedding", _is_valid_embedding())
    valid_vectors = vectors.filter(_is_valid_embedding()).select(
        key.alias("key"), "embedding", _embedding_digest()
    )
    nodes = materialize_with_ids(_deduplicate_vectors(valid_vectors), "node", "vectors")
    search_results = stored(_search_all_shards(nodes, settings), "findings")
    max_beam_width, min_recall = search_results.agg(
        F.max("beam"), F.min("recall")
    ).first()

    keys = valid_vectors.select("key", "digest").distinct()
    results = lookup_join(
        keys, _compute_node_results(nodes, search_results), ["digest"], ["key"]
    ).drop("digest")

    def build_result_columns(result: Column) -> dict[str, Column]:
        component_id = coalesce(result["component_id"], col("vec_id"))
        return {
            "n_links": coalesce(result["n_links"], lit(0)),
            "component_id": component_id,
            "kept": component_id.eqNullSafe(col("vec_id")),
            "beam": lit(max_beam_width).cast("long"),
            "recall": lit(min_recall).cast("double"),
        }

    return join_results(vectors, key, results, build_result_columns)


@dataclass(frozen=True)
class _Vectors:
    """A task's rows as NumPy arrays; `units` holds the L2-normalized float64 vectors."""

    nodes: np.ndarray
    copies: np.ndarray
    homes: np.ndarray
    units: np.ndarray

    @classmethod
    def read(cls, table: pa.Table) -> "_Vectors":
        values, _ = flatten_list_array(table["embedding"].combine_chunks())
        vectors = values.astype(np.float64).reshape(len(table), -1)
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        return cls(
            *(table[name].to_numpy() for name in ("node", "copies", "home")), vectors
        )


class _ShardSearch:
    """Similarity search of one query block against one shard."""

    def __init__(
        self, queries: pa.Table, shard: pa.Table, settings: SearchSettings
    ) -> None:
        shard = shard.sort_by("rank")
        self.queries = _Vectors.read(queries)
        self.shard = _Vectors.read(shard)
        self.graph = Graph(
            self.shard.units.astype(np.float32), _read_graph_layers(shard)
        )
        self.threshold = settings.threshold
        audit_queries = self.queries.units[queries["audited"].to_numpy()]
        self.beam, self.recall = self._audit(audit_queries, settings)

    def findings(self) -> Iterator[pa.RecordBatch]:
        """Yield `_SEARCH_RESULT_SCHEMA` batches. `n_links` counts the neighbors of `node` in
        `shard`: the copies of vector `root`, or all neighbors if `root` equals `node`.
        """
        queries, shard = self.queries, self.shard
        yield self._rows(queries.nodes[:1], queries.nodes[:1], shard.homes[0], 0)
        query_idx, match_idx, needs_scan = self._search(queries.units, self.beam)
        query_idx, match_idx = np.array([query_idx, match_idx])[
            :, queries.nodes[query_idx] != shard.nodes[match_idx]
        ]
        yield self._rows(
            queries.nodes[query_idx],
            shard.nodes[match_idx],
            shard.homes[0],
            shard.copies[match_idx],
        )
        yield self._rows(
            shard.nodes[match_idx],
            queries.nodes[query_idx],
            queries.homes[query_idx],
            queries.copies[query_idx],
        )

        nodes = roots = np.empty(0, np.int64)
        for batch_idx, is_match in self._scan(
            queries.units, np.flatnonzero(needs_scan)
        ):
            query_nodes = queries.nodes[batch_idx]
            is_match &= query_nodes[:, None] != shard.nodes
            yield self._rows(
                query_nodes, query_nodes, shard.homes[0], is_match @ shard.copies
            )
            query_idx, match_idx = np.nonzero(is_match)
            endpoints = np.append(nodes, query_nodes[query_idx]), np.append(
                roots, shard.nodes[match_idx]
            )
            nodes, roots = contract_to_stars(*endpoints)
        yield self._rows(nodes, roots, shard.homes[0], 0)

    def _audit(
        self, audit_queries: np.ndarray, settings: SearchSettings
    ) -> tuple[int, float]:
        """Double the beam width until both sampled queries and probes meet the recall target."""
        samples, beam_width = (audit_queries, self._probes()), settings.first_beam
        while (
            recall := min(self._recall(sample, beam_width) for sample in samples)
        ) < settings.least_recall:
            beam_width *= 2
        return beam_width, recall

    def _probes(self) -> np.ndarray:
        """Generate synthetic queries by rotating shard vectors to just within the threshold.

        Real matches may be too rare to estimate recall reliably.
        """
        rng = np.random.default_rng(0)
        base_vectors = rng.choice(self.shard.units, AUDIT_PROBES)
        orthogonal = rng.standard_normal(base_vectors.shape)
        orthogonal -= (orthogonal * base_vectors).sum(
            axis=1, keepdims=True
        ) * base_vectors
        orthogonal /= (
            np.linalg.norm(orthogonal, axis=1, keepdims=True) + np.finfo(float).tiny
        )
        cosine = min(1.0, self.threshold + FLOAT32_TOLERANCE)
        return cosine * base_vectors + np.sqrt(1 - cosine**2) * orthogonal

    def _recall(self, queries: np.ndarray, beam_width: int) -> float:
        query_idx, _, needs_scan = self._search(queries, beam_width)
        num_expected = sum(
            is_match.sum()
            for _, is_match in self._scan(queries, np.flatnonzero(~needs_scan))
        )
        return min(1.0, len(query_idx) / num_expected) if num_expected else 1.0

    def _search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query and shard indices of verified matches, and a mask of queries to scan."""
        matches = [np.empty((2, 0), np.int64)]
        needs_scan = np.full(len(queries), beam_width >= len(self.shard.nodes))
        batch_size = self.graph.queries_at_once(beam_width)
        for start in range(0, 0 if needs_scan.all() else len(queries), batch_size):
            batch = queries[start : start + batch_size]
            neighbors, similarities = self.graph.search(
                batch.astype(np.float32), beam_width
            )
            is_candidate = similarities >= self.threshold - FLOAT32_TOLERANCE
            needs_scan[start : start + batch_size] = is_saturated = is_candidate[
                :, beam_width // 2
            ]
            query_idx, ranks = np.nonzero(is_candidate & ~is_saturated[:, None])
            match_idx = neighbors[query_idx, ranks]
            is_match = (
                np.einsum("ij,ij->i", batch[query_idx], self.shard.units[match_idx])
                >= self.threshold
            )
            matches.append(np.array([start + query_idx, match_idx])[:, is_match])
        return *np.hstack(matches), needs_scan

    def _scan(
        self, queries: np.ndarray, query_idx: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Search the shard by brute force, yielding each batch's query indices and match mask."""
        batch_size = max(1, MAX_FLOATS_PER_BATCH // 4 // len(self.shard.nodes))
        for batch_idx in (
            query_idx[start : start + batch_size]
            for start in range(0, len(query_idx), batch_size)
        ):
            yield batch_idx, queries[batch_idx] @ self.shard.units.T >= self.threshold

    def _rows(self, *columns: np.ndarray | int) -> pa.RecordBatch:
        names = [field.split()[0] for field in _SEARCH_RESULT_SCHEMA.split(",")]
        arrays = np.broadcast_arrays(*columns, self.beam, self.recall)
        return pa.record_batch(
            [np.ascontiguousarray(column) for column in arrays], names
        )


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Collapse identical vectors into one node, with the number of distinct rows in `copies`."""
    counts = vectors.groupBy("digest").agg(
        count_distinct("key").alias("copies"),
        F.min("key.id").alias("first_id"),
        (count_if(col("key.id") % AUDIT_SAMPLE_INTERVAL == 0) > 0).alias("audited"),
    )
    return (
        vectors.select("digest", "embedding")
        .dropDuplicates(["digest"])
        .join(counts, "digest")
    )


def _search_all_shards(nodes: DataFrame, settings: SearchSettings) -> DataFrame:
    def search_shard(queries: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(queries) or not len(shard):
            return pa.table({})
        return pa.Table.from_batches(_ShardSearch(queries, shard, settings).findings())

    total_floats = nodes.agg(F.sum(size("embedding") + DEGREE)).first()[0] or 0
    num_shards = max(settings.least_shards, -(-total_floats // settings.task_floats))
    shard_id = pmod(xxhash64("digest"), lit(num_shards))
    sharded = nodes.drop("first_id").withColumns(
        {"length": size("embedding"), "home": shard_id}
    )
    index_schema = (
        sharded.drop("digest")
        .schema.add("rank", "long")
        .add("links", ArrayType(IntegerType()))
    )
    graphs = stored(
        sharded.groupBy("length", "home").applyInArrow(
            _build_shard_index, index_schema
        ),
        "graphs",
    )

    group_keys = ["length", "block", "shard"]
    query_nodes = sharded.drop("digest")
    queries = query_nodes.withColumns(
        {"block": col("home"), "shard": explode_range(num_shards)}
    )
    replicas = graphs.withColumns(
        {"block": explode_range(num_shards), "shard": col("home")}
    )
    return (
        queries.groupBy(*group_keys)
        .cogroup(replicas.groupBy(*group_keys))
        .applyInArrow(search_shard, _SEARCH_RESULT_SCHEMA)
    )


def _build_shard_index(shard: pa.Table) -> pa.Table:
    """Build the shard's HNSW index, adding each row's graph `rank` and per-level `links`."""
    shard = shard.sort_by("digest").drop_columns("digest")
    layers = Graph.build(_Vectors.read(shard).units.astype(np.float32)).layers
    ranks = np.concatenate([np.arange(len(layer)) for layer in layers])
    links = np.vstack(layers)[np.argsort(ranks, kind="stable")].ravel()
    ranked = shard.append_column("rank", pa.array(np.arange(len(shard))))
    return ranked.append_column(
        "links", to_list_array(links, lengths_to_offsets(np.bincount(ranks) * DEGREE))
    )


def _read_graph_layers(shard: pa.Table) -> list[np.ndarray]:
    links, offsets = flatten_list_array(shard["links"].combine_chunks())
    neighbor_lists = links.reshape(-1, DEGREE)
    starts = offsets[:-1] // DEGREE
    num_levels = np.diff(offsets) // DEGREE
    return [
        neighbor_lists[starts[num_levels > level] + level]
        for level in range(num_levels.max())
    ]


def _compute_node_results(nodes: DataFrame, search_results: DataFrame) -> DataFrame:
    """Compute `n_links` and `component_id` for each distinct vector digest."""
    is_scan = col("node") == col("root")
    # A full scan of a shard already counts every neighbor that the index searches found in it.
    search_link_count = F.sum(when(~is_scan, col("n_links")))
    shard_link_count = greatest(search_link_count, F.max(when(is_scan, col("n_links"))))
    degrees = (
        search_results.select("node", "root", "shard", "n_links")
        .distinct()
        .groupBy("node", "shard")
        .agg(shard_link_count.alias("n_links"))
        .groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
    )
    clustered = (
        nodes.drop("embedding")
        .join(connected_components(search_results.filter(~is_scan)), "node", "left")
        .join(degrees, "node", "left")
        .withColumn("root", coalesce("root", "node"))
        .withColumn("n_links", coalesce("n_links", lit(0)) + col("copies") - 1)
    )
    clustered = stored(clustered, "placed")
    component_ids = clustered.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    labeled = lookup_join(clustered, component_ids, ["root"], ["node"])
    return labeled.select("digest", "n_links", "component_id")


def _is_valid_embedding() -> Column:
    all_finite = forall(
        "embedding", lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    return coalesce(all_finite & exists("embedding", lambda x: x != 0), lit(False))


def _embedding_digest() -> Column:
    high = xxhash64("embedding")
    low = xxhash64(lit(1), "embedding")
    return struct(high.alias("high"), low.alias("low")).alias("digest")

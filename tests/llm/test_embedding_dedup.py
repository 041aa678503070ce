"""Tests for embedding deduplication, checked against a brute-force all-pairs comparison."""

from math import inf, nan

import numpy as np

from daytally.llm.embedding_dedup import SearchSettings, cluster_embeddings
from daytally.llm.hnsw import Graph
from tests.llm.support import (
    components,
    passthrough_columns_preserved,
    with_conflicting_columns,
)
from tests.support import make_df, sort_nulls_last, rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def units(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_hnsw_search_finds_nearest_neighbours():
    vectors = units(np.random.default_rng(1).standard_normal((3_000, 32))).astype(
        np.float32
    )
    graph = Graph.build(vectors)
    queries = vectors[::50]
    neighbours, _ = graph.search(queries, beam=40)
    ground_truth = np.argsort(-queries @ vectors.T, axis=1)[:, :10]
    assert [len(layer) for layer in graph.layers] == [3_000, 187, 11]
    assert (
        np.mean(
            [
                np.isin(exact, approx[:10])
                for exact, approx in zip(ground_truth, neighbours, strict=True)
            ]
        )
        > 0.9
    )


def test_clusters_and_link_counts_match_brute_force(spark):
    rng = np.random.default_rng(2)
    originals = units(rng.standard_normal((1_200, 32)))
    near_threshold = originals[:300] + 0.058 * rng.standard_normal((300, 32))
    dense_cluster = originals[-1] + 0.04 * rng.standard_normal((700, 32))
    chain = [
        originals[-2] * np.cos(angle) + originals[-3] * np.sin(angle)
        for angle in np.arange(0, 3, 0.2)
    ]
    duplicates = [originals[:20]] * 2
    vectors = rng.permutation(
        np.vstack([originals, near_threshold, dense_cluster, chain, *duplicates])
    )
    adjacency = units(vectors) @ units(vectors).T >= 0.95
    roots = components(range(len(vectors)), np.argwhere(adjacency).tolist())

    clustered_df = cluster_embeddings(
        make_df(VECTORS_SCHEMA, enumerate(vectors.tolist()))
    )
    assert rows(clustered_df, "vec_id", "n_links", "component_id", "kept") == [
        (vec_id, adjacency[vec_id].sum() - 1, root, root == vec_id)
        for vec_id, root in roots.items()
    ]


def test_beam_widens_until_recall_target_is_met(spark):
    vectors = np.random.default_rng(3).standard_normal((2_000, 64))
    settings = SearchSettings(first_beam=2, least_shards=1)
    result = cluster_embeddings(
        make_df(VECTORS_SCHEMA, enumerate(vectors.tolist())), settings
    ).first()
    assert result.beam > 2 and result.recall >= settings.least_recall


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [-inf, 1.0]] * 2
    cases = [
        *((vec_id, vector, 0, vec_id) for vec_id, vector in enumerate(invalid_vectors)),
        (20, [1.0, 0.0], 3, 20),
        (20, [1.0, 0.0], 3, 20),
        (21, [1e300, 1e299], 3, 20),
        (22, [1e-300, 0.0], 3, 20),
        (None, [1.0, 0.0], 3, 20),
        (22, [-1.0, 0.0], 0, 22),
        (23, [1.0, 0.0, 0.0], 0, 23),
        (3, [1.0], 1, 3),
        (24, [5.0], 1, 3),
    ]
    vectors_df = with_conflicting_columns(
        make_df(VECTORS_SCHEMA, (case[:2] for case in cases)), "kept", "n_links"
    )
    result = cluster_embeddings(vectors_df).collect()
    assert sort_nulls_last(
        (row.vec_id, row.n_links, row.component_id) for row in result
    ) == sort_nulls_last((case[0], *case[2:]) for case in cases)
    assert passthrough_columns_preserved(result)


def test_handles_empty_input(spark):
    assert cluster_embeddings(make_df(VECTORS_SCHEMA, [])).collect() == []

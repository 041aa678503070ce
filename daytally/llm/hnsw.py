"""A hierarchical navigable small-world (HNSW) graph over unit vectors, with batched build and search.

See Malkov and Yashunin (2018). Each iteration expands one node for every query in a batch, so that
the search can be vectorized.
"""

from dataclasses import dataclass

import numpy as np

from daytally.llm.workers import run_start_mask

DEGREE = 32
CHOSEN_LINKS = 16
BUILD_BEAM = 48
UPPER_BEAM = 2
NODES_PER_BATCH = 512
MAX_FLOATS_PER_BATCH = 2_000_000
NO_NODE = -1


@dataclass
class Graph:
    """An HNSW index. `layers[k][i]` lists the neighbours of node i on level k, padded with NO_NODE.

    Level k holds the first 1/CHOSEN_LINKS^k of the nodes, so the nodes must be in random order.
    Node 0 is on every level and is the entry point for all searches.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray) -> "Graph":
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] >= 2 * CHOSEN_LINKS:
            layer_sizes.append(layer_sizes[-1] // CHOSEN_LINKS)
        graph = cls(
            vectors,
            [np.full((size, DEGREE), NO_NODE, np.int32) for size in layer_sizes],
        )
        batch_size = min(
            NODES_PER_BATCH, _rows_per_batch(BUILD_BEAM * vectors.shape[1])
        )
        for level in reversed(range(len(layer_sizes))):
            for start in range(0, layer_sizes[level], batch_size):
                graph._insert(
                    level, np.arange(start, min(start + batch_size, layer_sizes[level]))
                )
        return graph

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return `beam` approximate nearest neighbours per query and their cosines, best first."""
        return self._search_layer(0, queries, self._descend(queries, 0), beam)

    def queries_at_once(self, beam: int) -> int:
        """Return the query batch size that keeps `search` within the memory budget."""
        return _rows_per_batch(
            DEGREE * self.vectors.shape[1] + 4 * beam + len(self.vectors) // 16
        )

    def _descend(self, queries: np.ndarray, level: int) -> np.ndarray:
        entry_points = np.zeros((len(queries), 1), np.int32)
        for upper_level in range(len(self.layers) - 1, level, -1):
            entry_points, _ = self._search_layer(
                upper_level, queries, entry_points, UPPER_BEAM
            )
        return entry_points

    def _search_layer(
        self, level: int, queries: np.ndarray, entry_points: np.ndarray, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Beam search one layer, expanding each query's best unexpanded node until none remain."""
        active = np.arange(len(queries))
        nodes = np.full((len(queries), beam), NO_NODE, np.int32)
        scores = np.full(nodes.shape, -np.inf, np.float32)
        nodes[:, : entry_points.shape[1]] = entry_points
        scores[:, : entry_points.shape[1]] = self._cosines(queries, entry_points)
        pending = nodes != NO_NODE
        visited = np.zeros((len(queries), len(self.layers[level]) + 1), bool)
        visited[active[:, None], entry_points] = True

        while len(active := active[pending[active].any(axis=1)]):
            best = pending[active].argmax(axis=1)
            pending[active, best] = False
            neighbours = self.layers[level][nodes[active, best]]
            neighbours[visited[active[:, None], neighbours]] = NO_NODE
            visited[active[:, None], neighbours] = True
            cosines = self._cosines(queries[active], neighbours)

            improved = (cosines > scores[active, -1:]).any(axis=1)
            rows = active[improved]
            neighbours = neighbours[improved]
            merged_scores = np.hstack([scores[rows], cosines[improved]])
            order = np.argsort(-merged_scores, axis=1)[:, :beam]
            scores[rows] = np.take_along_axis(merged_scores, order, 1)
            nodes[rows] = np.take_along_axis(
                np.hstack([nodes[rows], neighbours]), order, 1
            )
            unexpanded = np.hstack([pending[rows], neighbours != NO_NODE])
            pending[rows] = np.take_along_axis(unexpanded, order, 1)
        return nodes, scores

    def _insert(self, level: int, new_nodes: np.ndarray) -> None:
        """Insert a batch of nodes, linking them to neighbours in the graph and within the batch."""
        queries = self.vectors[new_nodes]
        candidates = np.tile(new_nodes, (len(new_nodes), 1))
        scores = queries @ queries.T
        np.fill_diagonal(scores, -np.inf)
        if new_nodes[0]:
            entry_points = self._descend(queries, level)[:, :1]
            entry_points[entry_points >= new_nodes[0]] = 0
            nearest, cosines = self._search_layer(
                level, queries, entry_points, BUILD_BEAM
            )
            candidates = np.hstack([candidates, nearest])
            scores = np.hstack([scores, cosines])
        neighbours = self._diverse(candidates, scores, CHOSEN_LINKS)
        self.layers[level][new_nodes, : neighbours.shape[1]] = neighbours
        rows, columns = np.nonzero(neighbours != NO_NODE)
        self._link_back(self.layers[level], neighbours[rows, columns], new_nodes[rows])

    def _link_back(
        self, layer: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add reverse edges and prune the neighbours of any node that exceeds DEGREE."""
        missing = np.flatnonzero((layer[sources] != targets[:, None]).all(axis=1))
        order = missing[np.argsort(sources[missing], kind="stable")]
        is_run_start = run_start_mask(sources[order])
        unique_sources = sources[order][is_run_start]
        row = np.cumsum(is_run_start) - 1
        column = np.arange(len(order)) - np.flatnonzero(is_run_start)[row]
        column += (layer[unique_sources] != NO_NODE).sum(axis=1)[row]
        adjacency = np.full(
            (len(unique_sources), column.max(initial=DEGREE) + 1), NO_NODE, np.int32
        )
        adjacency[:, :DEGREE] = layer[unique_sources]
        adjacency[row, column] = targets[order]
        layer[unique_sources] = adjacency[:, :DEGREE]

        overflow = np.flatnonzero(adjacency[:, DEGREE] != NO_NODE)
        batch_size = _rows_per_batch(adjacency.shape[1] * self.vectors.shape[1])
        for rows in (
            overflow[start : start + batch_size]
            for start in range(0, len(overflow), batch_size)
        ):
            cosines = self._cosines(self.vectors[unique_sources[rows]], adjacency[rows])
            layer[unique_sources[rows]] = self._diverse(
                adjacency[rows], cosines, DEGREE
            )

    def _diverse(
        self, nodes: np.ndarray, scores: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select neighbours, preferring those closer to the node than to any already selected."""
        order = np.argsort(-scores, axis=1)[:, :BUILD_BEAM]
        scores = np.take_along_axis(scores, order, 1)
        nodes = np.where(scores > -np.inf, np.take_along_axis(nodes, order, 1), NO_NODE)
        vectors = self.vectors[nodes]
        dominates = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
        pruned = nodes == NO_NODE
        for rank in range(nodes.shape[1]):
            pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~pruned[:, rank, None]
            )
        return np.take_along_axis(
            nodes, np.argsort(pruned, axis=1, kind="stable")[:, :max_neighbours], 1
        )

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        cosines = (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        cosines[nodes == NO_NODE] = -np.inf
        return cosines


def _rows_per_batch(floats_per_row: int) -> int:
    return max(1, MAX_FLOATS_PER_BATCH // floats_per_row)

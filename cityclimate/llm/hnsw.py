"""Hierarchical navigable small-world (HNSW) index (Malkov and Yashunin, 2018) for one shard of unit vectors.

Nodes are numbered by descending level, so each layer holds a prefix of them and node 0 is the entry point.
A layer is a matrix with one row of neighbours per node, padded with -1. Searches and
insertions traverse the graph in batches, which keeps the work vectorised in NumPy.
"""

from dataclasses import dataclass

import numpy as np

from cityclimate.llm.arrays import lengths_to_offsets

_SEARCH_BATCH_SIZE = 512


def _top_k_by_cosine(
    nodes: np.ndarray, cosines: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-cosines, axis=1, kind="stable")[:, :k]
    return np.take_along_axis(nodes, order, 1), np.take_along_axis(cosines, order, 1)


@dataclass(frozen=True)
class Graph:
    """HNSW graph over distinct unit ``vectors``. ``layers`` starts with the base layer, which holds every node."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam_width: int) -> "Graph":
        """Build the graph. Vectors must be in random order, as each layer takes the first ``1 / degree`` of the one below."""
        layers = [np.full((len(vectors), 2 * degree), -1, np.int32)]
        while len(layers[-1]) >= 2 * degree:
            layers.append(np.full((len(layers[-1]) // degree, degree), -1, np.int32))
        graph, start = cls(vectors, layers), 1
        while start < len(vectors):
            end = min(start + min(start // 4 + 1, _SEARCH_BATCH_SIZE), len(vectors))
            graph._insert(np.arange(start, end), degree, beam_width)
            start = end
        return graph

    def search(self, queries: np.ndarray, k: int, beam_width: int) -> np.ndarray:
        """Return the ``k`` approximate nearest neighbours of each unit query vector, nearest first and padded with -1."""
        results = []
        for start in range(0, len(queries), _SEARCH_BATCH_SIZE):
            query_batch = queries[start : start + _SEARCH_BATCH_SIZE]
            nodes = np.zeros((len(query_batch), 1), np.int32)
            for layer in self.layers[:0:-1]:
                nodes, _ = self._walk(layer, query_batch, nodes[:, 0], 1)
            results.append(
                self._walk(
                    self.layers[0], query_batch, nodes[:, 0], max(beam_width, k)
                )[0][:, :k]
            )
        return np.concatenate(results)

    def _cosines(self, nodes: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Compute the cosine similarity of each row of nodes to its query, using ``-inf`` for padding."""
        return np.where(
            nodes < 0,
            -np.inf,
            (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0],
        )

    def _walk(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, ...]:
        """Search a layer best-first, keeping the ``beam_width`` nearest visited nodes until all are expanded."""
        query_indices = np.arange(len(queries))[:, None]
        nodes, cosines = np.full((len(queries), beam_width), -1, np.int32), np.full(
            (len(queries), beam_width), -np.inf, np.float32
        )
        nodes[:, 0] = entry_points
        cosines[:, :1] = self._cosines(nodes[:, :1], queries)
        frontier_cosines = cosines.copy()
        # The extra last column absorbs writes for the -1 padding index.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[query_indices, nodes] = True
        while frontier_cosines.max() > -np.inf:
            nearest = frontier_cosines.argmax(axis=1)[:, None]
            frontier_cosines[query_indices, nearest] = -np.inf
            neighbours = layer[nodes[query_indices, nearest][:, 0]]
            neighbours[visited[query_indices, neighbours]] = -1
            visited[query_indices, neighbours] = True
            neighbour_cosines = self._cosines(neighbours, queries)
            merged = [
                np.hstack(pair)
                for pair in (
                    (nodes, neighbours),
                    (cosines, neighbour_cosines),
                    (frontier_cosines, neighbour_cosines),
                )
            ]
            top_indices = (
                np.argpartition(merged[1], -beam_width, axis=1)[:, -beam_width:]
                + query_indices * merged[1].shape[1]
            )
            nodes, cosines, frontier_cosines = (
                values.take(top_indices) for values in merged
            )
        return _top_k_by_cosine(nodes, cosines, beam_width)

    def _diverse(self, nodes: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
        """Select neighbours, preferring candidates closer to the node than to any already selected, then the nearest."""
        candidates, cosines = _top_k_by_cosine(
            candidates, self._cosines(candidates, self.vectors[nodes]), None
        )
        candidate_vectors = self.vectors.take(candidates, axis=0)
        dominates = np.triu(
            candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
            > cosines[:, None, :],
            1,
        )
        is_pruned = candidates < 0
        for rank in range(candidates.shape[1]):
            is_pruned |= dominates[:, rank] & ~is_pruned[:, [rank]]
        return np.take_along_axis(
            candidates, np.argsort(is_pruned, axis=1, kind="stable")[:, :k], 1
        )

    def _insert(self, batch: np.ndarray, degree: int, beam_width: int) -> None:
        queries = self.vectors[batch]
        nodes = np.zeros((len(batch), 1), np.int32)
        for layer in reversed(self.layers):
            new_nodes = batch[batch < len(layer)]
            nodes, cosines = self._walk(
                layer,
                queries,
                nodes[:, 0],
                max(beam_width, degree) if len(new_nodes) else 1,
            )
            if num_new := len(new_nodes):
                # Nodes in the same batch are not yet reachable through the graph, so compare them directly.
                peers = np.where(np.eye(num_new, dtype=bool), -1, new_nodes)
                peer_cosines = np.where(
                    peers < 0, -np.inf, queries[:num_new] @ queries[:num_new].T
                )
                scored_candidates = np.hstack([nodes[:num_new], peers]), np.hstack(
                    [cosines[:num_new], peer_cosines]
                )
                layer[new_nodes, :degree] = self._diverse(
                    new_nodes,
                    _top_k_by_cosine(*scored_candidates, nodes.shape[1])[0],
                    degree,
                )
                self._link_back(layer, new_nodes)

    def _link_back(self, layer: np.ndarray, new_nodes: np.ndarray) -> None:
        """Add the reverse of each new edge, reselecting neighbours for nodes that exceed the maximum degree."""
        rows, columns = np.nonzero(layer[new_nodes] >= 0)
        sources = new_nodes[rows]
        targets = layer[new_nodes[rows], columns]
        missing = np.flatnonzero((layer[targets] != sources[:, None]).all(axis=1))
        missing = missing[np.argsort(targets[missing], kind="stable")]
        unique_targets, edge_counts = np.unique(targets[missing], return_counts=True)
        sources = sources[missing]
        offsets = lengths_to_offsets(edge_counts)
        for edge_count in np.unique(edge_counts):
            target_indices = np.flatnonzero(edge_counts == edge_count)
            for batch in np.array_split(
                target_indices, -(-len(target_indices) // _SEARCH_BATCH_SIZE)
            ):
                candidates = -np.sort(
                    -np.hstack(
                        [
                            layer[unique_targets[batch]],
                            sources[offsets[batch, None] + np.arange(edge_count)],
                        ]
                    )
                )
                neighbours = candidates[:, : layer.shape[1]]
                exceeds_degree = candidates[:, layer.shape[1]] >= 0
                neighbours[exceeds_degree] = self._diverse(
                    unique_targets[batch][exceeds_degree],
                    candidates[exceeds_degree],
                    layer.shape[1],
                )
                layer[unique_targets[batch]] = neighbours

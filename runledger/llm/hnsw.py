"""A hierarchical navigable small-world (HNSW) graph over the unit vectors of one shard (Malkov and Yashunin, 2018).

Queries and inserts are batched so that NumPy can vectorize the inner loops.
The vectors must be in random order, because each layer holds a prefix of them.
"""

from dataclasses import dataclass

import numpy as np

_NUM_LINKS = 16
_MAX_DEGREE = 2 * _NUM_LINKS
_EF_CONSTRUCTION = 32
_INSERT_BATCH_SIZE = 1024
_VALUES_PER_BATCH = 2**19
_NO_NODE = -1


@dataclass(frozen=True)
class Graph:
    """An HNSW index of float32 unit vectors, with per-layer adjacency lists ordered from the top layer down."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray) -> "Graph":
        """Build a graph over all vectors, initializing each layer with the nodes and links of the one above."""
        sizes = [len(vectors)]
        while sizes[-1] > _MAX_DEGREE:
            sizes.append(sizes[-1] // _NUM_LINKS)
        graph = cls(vectors.astype(np.float32), [])
        layer = np.full((1, _MAX_DEGREE), _NO_NODE, np.int32)
        for size in reversed(sizes):
            num_inserted = len(layer)
            layer = np.pad(
                layer, ((0, size - num_inserted), (0, 0)), constant_values=_NO_NODE
            )
            graph.layers.append(layer)
            while num_inserted < size:
                end = min(size, 2 * num_inserted, num_inserted + _INSERT_BATCH_SIZE)
                graph._insert(np.arange(num_inserted, end))
                num_inserted = end
        return graph

    @classmethod
    def restore(cls, vectors: np.ndarray, layers: list[bytes]) -> "Graph":
        """Restore a graph from its vectors and serialized layers."""
        return cls(
            vectors.astype(np.float32),
            [
                np.frombuffer(layer, np.int32).reshape(-1, _MAX_DEGREE)
                for layer in layers
            ],
        )

    def within(
        self, queries: np.ndarray, threshold: float, beam_width: int
    ) -> np.ndarray:
        """Run an approximate range search and return a query-by-node mask of cosines at or above ``threshold``.

        Beam search finds the initial matches, which are then expanded breadth-first, so the number of results
        is not limited by ``beam_width``. Falls back to brute force if the beam covers the whole graph.
        """
        queries = queries.astype(np.float32)
        if beam_width >= len(self.vectors):
            return queries @ self.vectors.T >= threshold
        nodes, cosines = self._search(queries, beam_width)
        matches, visited = np.zeros((2, len(queries), len(self.vectors) + 1), bool)
        visited[:, _NO_NODE] = True
        rows, cols = np.nonzero(cosines >= threshold)
        nodes = nodes[rows, cols]
        while len(rows):
            matches[rows, nodes] = visited[rows, nodes] = True
            reached = np.zeros_like(visited)
            for batch in _batch_slices(len(rows), _MAX_DEGREE):
                reached[rows[batch, None], self.layers[-1][nodes[batch]]] = True
            rows, nodes = np.divmod(
                np.flatnonzero(reached & ~visited), visited.shape[1]
            )
            visited |= reached
            is_match = paired_cosines(queries, rows, self.vectors, nodes) >= threshold
            rows, nodes = rows[is_match], nodes[is_match]
        return matches[:, :-1]

    def _search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Descend greedily through the upper layers, then run a beam search on the bottom layer."""
        entry_points = np.zeros(len(queries), np.int32)
        for layer in self.layers[:-1]:
            entry_points = self._search_layer(layer, queries, entry_points, 1)[0][:, 0]
        return self._search_layer(self.layers[-1], queries, entry_points, beam_width)

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        active = np.arange(len(queries))
        nodes = np.full((len(queries), beam_width), _NO_NODE, np.int32)
        nodes[:, 0] = entry_points
        cosines = self._cosines(queries, active, nodes)
        unexpanded = nodes != _NO_NODE
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, _NO_NODE] = visited[active, entry_points] = True
        while len(active):
            best = np.where(unexpanded[active], cosines[active], -np.inf).argmax(axis=1)
            unexpanded[active, best] = False
            neighbours = layer[nodes[active, best]]
            neighbours[visited[active[:, None], neighbours]] = _NO_NODE
            visited[active[:, None], neighbours] = True
            scores = np.hstack(
                [cosines[active], self._cosines(queries, active, neighbours)]
            )
            top_k = (
                np.arange(len(active))[:, None],
                np.argpartition(-scores, beam_width - 1, axis=1)[:, :beam_width],
            )
            cosines[active] = scores[top_k]
            nodes[active] = np.hstack([nodes[active], neighbours])[top_k]
            unexpanded[active] = np.hstack(
                [unexpanded[active], neighbours != _NO_NODE]
            )[top_k]
            active = active[unexpanded[active].any(axis=1)]
        return nodes, cosines

    def _cosines(
        self, queries: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return the cosine similarity of each selected query to its row of nodes, with ``-inf`` for empty slots."""
        has_node = nodes != _NO_NODE
        cosines = np.full(nodes.shape, -np.inf, np.float32)
        cosines[has_node] = paired_cosines(
            queries,
            np.repeat(rows, has_node.sum(axis=1)),
            self.vectors,
            nodes[has_node],
        )
        return cosines

    def _insert(self, nodes: np.ndarray) -> None:
        """Insert nodes into the bottom layer, linking them to near neighbours from both the graph and the batch."""
        layer = self.layers[-1]
        vectors = self.vectors[nodes]
        batch_neighbours = nodes[
            np.argsort(-(vectors @ vectors.T), axis=1)[:, : _NUM_LINKS // 2]
        ]
        layer[nodes, :_NUM_LINKS] = self._diverse(
            nodes,
            np.hstack([self._search(vectors, _EF_CONSTRUCTION)[0], batch_neighbours]),
            _NUM_LINKS,
        )
        rows, cols = np.nonzero(layer[nodes] != _NO_NODE)
        sources = nodes[rows]
        targets = layer[nodes[rows], cols]
        order = np.lexsort(
            (-paired_cosines(self.vectors, sources, self.vectors, targets), targets)
        )
        unique_targets, starts, rows = np.unique(
            targets[order], return_index=True, return_inverse=True
        )
        ranks = np.arange(len(order)) - starts[rows]
        backlinks = np.full((len(unique_targets), _NUM_LINKS), _NO_NODE, np.int32)
        in_top_k = ranks < _NUM_LINKS
        backlinks[rows[in_top_k], ranks[in_top_k]] = sources[order][in_top_k]
        layer[unique_targets] = self._diverse(
            unique_targets, np.hstack([layer[unique_targets], backlinks]), _MAX_DEGREE
        )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select neighbours, preferring candidates closer to the node than to any already selected neighbour.

        Without this heuristic, a cluster of near-duplicates would only link internally and trap searches that enter it.
        """
        candidates = np.sort(candidates, axis=1)
        candidates[
            (np.diff(candidates, prepend=_NO_NODE) == 0)
            | (candidates == nodes[:, None])
        ] = _NO_NODE
        cosines = self._cosines(self.vectors, nodes, candidates)
        order = np.arange(len(nodes))[:, None], np.argsort(-cosines, axis=1)
        candidates = candidates[order]
        cosines = cosines[order]
        pruned = candidates == _NO_NODE
        for batch in _batch_slices(
            len(nodes), candidates.shape[1] * self.vectors.shape[1]
        ):
            candidate_vectors = self.vectors[candidates[batch]]
            is_closer = (
                candidate_vectors @ candidate_vectors.transpose(0, 2, 1).copy()
                > cosines[batch, None, :]
            )
            for i in range(candidates.shape[1] - 1):
                pruned[batch, i + 1 :] |= (
                    is_closer[:, i, i + 1 :] & ~pruned[batch, i, None]
                )
        return np.take_along_axis(
            candidates, np.argsort(pruned, axis=1, kind="stable")[:, :count], axis=1
        )


def paired_cosines(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Return the cosine similarity of each indexed pair of unit vectors, in the dtype of ``left``."""
    cosines = np.empty(len(left_rows), left.dtype)
    for batch in _batch_slices(len(left_rows), left.shape[1]):
        cosines[batch] = np.einsum(
            "ij,ij->i", left.take(left_rows[batch], 0), right.take(right_rows[batch], 0)
        )
    return cosines


def _batch_slices(num_rows: int, width: int) -> list[slice]:
    batch_size = _VALUES_PER_BATCH // width + 1
    return [
        slice(start, start + batch_size) for start in range(0, num_rows, batch_size)
    ]

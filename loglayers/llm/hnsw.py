"""A hierarchical navigable small-world graph over the unit vectors of one shard.

Vectors are inserted and searched in batches: numpy advances the beams of many
queries together.  Upper layers hold ever smaller random subsets and lead a
search to the right region of the full layer.
"""

from __future__ import annotations

import numpy as np


class Graph:
    """Neighbour lists by layer over ``vectors`` (rows of length 1), built in the given order."""

    def __init__(self, vectors: np.ndarray, links: int = 16, beam: int = 48, thin: int = 16, batch: int = 512):
        self.vectors = vectors.astype(np.float32)
        self.batch = batch
        size = len(vectors)
        sizes = [size]
        while sizes[-1] > thin:
            sizes.append(-(-sizes[-1] // thin))
        # The first rows form the upper layers, so rows must come in random order.
        self.layers: list[np.ndarray] = []
        layer = np.full((1, 2 * links), -1, np.int32)
        for size in reversed(sizes):
            done = len(layer)
            layer = np.concatenate([layer, np.full((size - done, 2 * links), -1, np.int32)])
            while done < size:
                new = np.arange(done, min(size, 2 * done, done + batch))
                near, scores = self._descend(self.vectors[new], layer, done, beam)
                self._connect(layer, new, near, scores, links)
                done = new[-1] + 1
            self.layers.append(layer)
        self.layers[-1] = self._adopt(layer)

    @staticmethod
    def _adopt(layer: np.ndarray) -> np.ndarray:
        """Let every vector that its nearest neighbours no longer name be found through the first of them."""
        named = np.zeros(len(layer), bool)
        for neighbours in layer.T[:8]:
            named |= (neighbours >= 0) & (layer[neighbours] == np.arange(len(layer))[:, None]).any(1)
        lost = np.flatnonzero(~named & (layer[:, 0] >= 0))
        lost = lost[np.argsort(layer[lost, 0], kind="stable")]
        _, first, counts = np.unique(layer[lost, 0], return_index=True, return_counts=True)
        more = np.full((len(layer), counts.max(initial=0)), -1, np.int32)
        more[layer[lost, 0], np.arange(len(lost)) - np.repeat(first, counts)] = lost
        return np.concatenate([layer, more], axis=1)

    @classmethod
    def stored(cls, vectors: np.ndarray, layers: list[np.ndarray]) -> Graph:
        """A graph from its vectors and finished layers."""
        graph = cls.__new__(cls)
        graph.vectors, graph.layers = vectors.astype(np.float32), layers
        return graph

    def _connect(self, layer: np.ndarray, new: np.ndarray, near: np.ndarray, scores: np.ndarray, links: int) -> None:
        kept = self._spread(near, scores, links)
        layer[new, :links] = kept
        source = np.repeat(new, links)[kept.ravel() >= 0]
        target = kept.ravel()[kept.ravel() >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
        width = layer.shape[1]
        for begin in range(0, len(nodes), self.batch):
            at = slice(begin, begin + self.batch)
            more = np.full((len(nodes[at]), counts[at].max()), -1, np.int32)
            place = np.arange(counts[at].sum()) - np.repeat(np.cumsum(counts[at]) - counts[at], counts[at])
            more[np.repeat(np.arange(len(more)), counts[at]), place] = source[first[at][0] : first[at][-1] + counts[at][-1]]
            both = np.concatenate([layer[nodes[at]], more], axis=1)
            score = np.einsum("qd,qkd->qk", self.vectors[nodes[at]], self.vectors[both])
            score[both < 0] = -np.inf
            best = np.argsort(-score, axis=1)[:, : 2 * width]
            both, score = np.take_along_axis(both, best, 1), np.take_along_axis(score, best, 1)
            full = (both >= 0).sum(1) > width
            layer[nodes[at]] = both[:, :width]
            if full.any():
                layer[nodes[at][full]] = self._spread(both[full], score[full], width)

    def _spread(self, near: np.ndarray, scores: np.ndarray, links: int) -> np.ndarray:
        """From neighbours sorted by score, those nearer to the vector than to any kept one; then the best of the rest."""
        between = np.einsum("qid,qjd->qij", self.vectors[near], self.vectors[near])
        kept = np.zeros(near.shape, bool)
        for k in range(near.shape[1]):
            crowded = (kept & (between[:, k] > scores[:, k, None])).any(1)
            kept[:, k] = ~crowded & (near[:, k] >= 0)
        order = np.argsort(np.where(near < 0, 2, np.where(kept, 0, 1)), axis=1, kind="stable")[:, :links]
        out = np.take_along_axis(near, order, 1)
        return np.pad(out, ((0, 0), (0, links - out.shape[1])), constant_values=-1)

    def _descend(self, queries: np.ndarray, last: np.ndarray, size: int, beam: int) -> tuple[np.ndarray, np.ndarray]:
        entry = np.zeros((len(queries), 1), np.int32)
        for layer in self.layers:
            entry = self._beam(queries, layer, len(layer), entry, 8)[0]
        return self._beam(queries, last, size, entry, beam)

    def _beam(self, queries: np.ndarray, layer: np.ndarray, size: int, entry: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest nodes that a best-first search from ``entry`` finds, sorted; -1 fills up."""
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), size + 1), bool)  # the last column stands for no node
        seen[:, -1] = True
        width = max(beam, entry.shape[1])
        near = np.full((len(queries), width), -1, np.int32)
        near[:, : entry.shape[1]] = entry
        seen[rows, near] = True
        score = np.einsum("qd,qkd->qk", queries, self.vectors[near])
        score[near < 0] = -np.inf
        open_ = near >= 0
        while True:
            active = np.flatnonzero(open_.any(1))
            if not len(active):
                break
            at = active[:, None]
            next_ = np.argsort(np.where(open_[active], -score[active], np.inf), axis=1)[:, :4]
            usable = np.take_along_axis(open_[active], next_, 1)
            open_[at, next_] = False
            fresh = np.where(usable[:, :, None], layer[near[at, next_]], -1).reshape(len(active), -1)
            fresh = np.sort(fresh, axis=1)
            fresh[:, 1:][fresh[:, 1:] == fresh[:, :-1]] = -1
            fresh[seen[at, fresh]] = -1
            seen[at, fresh] = True
            found = np.einsum("qd,qkd->qk", queries[active], self.vectors[fresh])
            found[fresh < 0] = -np.inf
            both = np.concatenate([score[active], found], axis=1)
            best = np.argsort(-both, axis=1, kind="stable")[:, :width]
            score[active] = np.take_along_axis(both, best, 1)
            near[active] = np.take_along_axis(np.concatenate([near[active], fresh], axis=1), best, 1)
            open_[active] = np.take_along_axis(np.concatenate([open_[active], fresh >= 0], axis=1), best, 1)
        order = np.argsort(-score, axis=1, kind="stable")[:, :beam]
        return np.take_along_axis(near, order, 1), np.take_along_axis(score, order, 1)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Node numbers and scores of about the ``beam`` nearest vectors of each query, best first."""
        entry = np.zeros((len(queries), 1), np.int32)
        for layer in self.layers[:-1]:
            entry = self._beam(queries, layer, len(layer), entry, 8)[0]
        return self._beam(queries, self.layers[-1], len(self.vectors), entry, beam)

    def within(self, queries: np.ndarray, least: float, beam: int) -> np.ndarray:
        """A row of flags per query: the nodes found with a score of at least ``least``.

        From the beam the search spreads to all neighbours that score almost
        as much; the wider the beam, the further below ``least`` it still spreads.
        """
        reach = least - 0.02 * beam / 32
        near, score = self.search(queries, beam)
        found = np.zeros((len(queries), len(self.vectors)), bool)
        tried = found.copy()
        query, place = np.nonzero(score >= reach)
        node, score = near[query, place], score[query, place]
        tried[query, node] = True
        while len(node):
            found[query, node] = score >= least
            next_ = self.layers[-1][node]
            query, node = np.repeat(query, next_.shape[1]), next_.ravel()
            fresh = (node >= 0) & ~tried[query, node]
            pairs = np.unique(query[fresh].astype(np.int64) * len(self.vectors) + node[fresh])
            query, node = pairs // len(self.vectors), pairs % len(self.vectors)
            tried[query, node] = True
            score = np.einsum("nd,nd->n", queries[query], self.vectors[node])
            close = score >= reach
            query, node, score = query[close], node[close], score[close]
        return found

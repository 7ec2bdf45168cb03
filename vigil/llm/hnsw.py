"""Hierarchical navigable small-world graph over unit vectors, in numpy.

Insertions and searches run in blocks, so each step of the graph walk is one
array operation over many queries.
"""

from __future__ import annotations

import numpy as np

#: rows inserted or searched together, and beam entries opened per step
BLOCK, OPENED = 256, 4


class Hnsw:
    """Graph layers of growing size; layer 0 holds every vector.

    ``near`` links per vector are kept on the upper layers, twice as many on
    layer 0; ``beam`` is the width of the searches made while building.
    """

    def __init__(self, vectors: np.ndarray, near: int = 16, beam: int = 48, seed: int = 7):
        self.vectors = vectors.astype("f4")
        count = len(vectors)
        level = np.floor(-np.log(1 - np.random.default_rng(seed).random(count)) / np.log(near)).astype(int)
        self.order = np.argsort(-level, kind="stable")  # upper layers are the first rows
        self.sorted = self.vectors[self.order]
        sizes = [int((level >= at).sum()) for at in range(level.max() + 1)]
        self.layers: list[np.ndarray] = []  # from the top layer down
        for at in range(len(sizes) - 1, -1, -1):
            self._add_layer(sizes[at], near * (1 if at else 2), beam)

    def _add_layer(self, size: int, width: int, beam: int) -> None:
        """Link the first ``size`` rows; rows of the layer above come first."""
        links = np.full((size, width), -1, "i4")
        done = len(self.layers[-1]) if self.layers else 0
        starts = list(range(0, done, BLOCK)) + list(range(done, size, BLOCK))
        for start in starts:
            stop = min(start + BLOCK, done if start < done else size)
            rows = np.arange(start, stop)
            block = self.sorted[start:stop]
            if start <= done:  # the rows above (or the first ones) have no finished graph to search
                known = np.arange(stop)
                similar = block @ self.sorted[:stop].T
            else:
                known, _ = self._walk(block, self._enter(block), links[:start], beam)
                similar = np.where(known >= 0, np.einsum("bkd,bd->bk", self.sorted[known], block), -np.inf)
                known = np.hstack([known, np.broadcast_to(rows, (len(rows), len(rows)))])
                similar = np.hstack([similar, block @ block.T])
            known = np.broadcast_to(known, similar.shape)
            similar = np.where(known == rows[:, None], -np.inf, similar)
            links[start:stop] = self._choose(known, similar, width)
            self._link_back(links, rows, width)
        self.layers.append(links)

    def _choose(self, known: np.ndarray, similar: np.ndarray, width: int) -> np.ndarray:
        """The links of each row: first candidates closer to the row than to
        any chosen one, which keep distant groups connected, then the nearest."""
        pool = min(known.shape[1], 2 * width)
        best = np.argpartition(-similar, pool - 1, axis=1)[:, :pool]
        best = np.take_along_axis(best, np.argsort(-np.take_along_axis(similar, best, 1), axis=1), 1)
        known, similar = np.take_along_axis(known, best, 1), np.take_along_axis(similar, best, 1)
        points = self.sorted[known]
        between = points @ points.transpose(0, 2, 1)
        chosen = np.zeros(known.shape, bool)
        for i in range(pool):
            hidden = (chosen[:, :i] & (between[:, i, :i] > similar[:, i, None])).any(axis=1)
            chosen[:, i] = ~hidden & (similar[:, i] > -np.inf)
        first = np.argsort(~chosen, axis=1, kind="stable")[:, :width]
        out = np.full((len(known), width), -1, "i4")
        usable = np.take_along_axis(similar, first, 1) > -np.inf
        out[:, :first.shape[1]] = np.where(usable, np.take_along_axis(known, first, 1), -1)
        return out

    def _link_back(self, links: np.ndarray, rows: np.ndarray, width: int) -> None:
        """Link the targets of new rows back to them, choosing anew where full."""
        source, target = np.repeat(rows, width), links[rows].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        nodes, begin, count = np.unique(target, return_index=True, return_counts=True)
        for start in range(0, len(nodes), BLOCK):
            some = slice(start, start + BLOCK)
            new = np.full((len(nodes[some]), int(count[some].max(initial=1))), -1, "i4")
            for i, (b, c) in enumerate(zip(begin[some], count[some])):
                new[i, :c] = source[b:b + c]
            known = np.sort(np.hstack([links[nodes[some]], new]), axis=1)
            known[:, 1:][known[:, 1:] == known[:, :-1]] = -1
            similar = np.einsum("bkd,bd->bk", self.sorted[known], self.sorted[nodes[some]])
            links[nodes[some]] = self._choose(known, np.where(known >= 0, similar, -np.inf), width)

    def _enter(self, queries: np.ndarray) -> np.ndarray:
        """The nearest found row of the layers built so far, per query."""
        at = np.zeros(len(queries), "i4")
        for links in self.layers:
            found, similar = self._walk(queries, at, links, OPENED)
            at = np.take_along_axis(found, similar.argmax(axis=1)[:, None], 1)[:, 0]
        return at

    def _walk(self, queries: np.ndarray, at: np.ndarray, links: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Beam search of one layer: the ``beam`` nearest rows found (or -1) and their similarities."""
        count = len(queries)
        ids = np.full((count, beam), -1, "i4")
        similar = np.full((count, beam), -np.inf, "f4")
        closed = np.ones((count, beam), bool)
        ids[:, 0], similar[:, 0], closed[:, 0] = at, np.einsum("bd,bd->b", self.sorted[at], queries), False
        seen = np.zeros((count, len(links)), bool)
        seen[np.arange(count), at] = True
        active = np.arange(count)
        while len(active):
            open_similar = np.where(closed[active], -np.inf, similar[active])
            top = np.argpartition(-open_similar, min(OPENED, beam) - 1, axis=1)[:, :OPENED]
            usable = np.take_along_axis(open_similar, top, 1) > -np.inf
            closed[active[:, None], top] = True
            next_ids = np.where(usable[:, :, None], links[ids[active[:, None], top]], -1).reshape(len(active), -1)
            next_ids.sort(axis=1)
            fresh = (next_ids >= 0) & ~seen[active[:, None], next_ids]
            fresh[:, 1:] &= next_ids[:, 1:] != next_ids[:, :-1]
            row, column = np.nonzero(fresh)
            seen[active[row], next_ids[row, column]] = True
            found = np.full(next_ids.shape, -np.inf, "f4")
            found[row, column] = np.einsum("nd,nd->n", self.sorted[next_ids[row, column]], queries[active[row]])
            all_similar = np.hstack([similar[active], found])
            keep = np.argpartition(-all_similar, beam - 1, axis=1)[:, :beam]
            similar[active] = np.take_along_axis(all_similar, keep, 1)
            ids[active] = np.take_along_axis(np.hstack([ids[active], next_ids]), keep, 1)
            closed[active] = np.take_along_axis(np.hstack([closed[active], ~fresh]), keep, 1)
            active = active[~closed[active].all(axis=1)]
        return np.where(similar > -np.inf, ids, -1), similar

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Row numbers of the ``beam`` nearest vectors found per query, -1 where fewer."""
        beam = min(beam, len(self.order))
        parts = []
        for start in range(0, len(queries), BLOCK):
            block = queries[start:start + BLOCK].astype("f4")
            at = np.zeros(len(block), "i4")
            for links in self.layers[:-1]:
                found, similar = self._walk(block, at, links, min(OPENED, len(links)))
                at = np.take_along_axis(found, similar.argmax(axis=1)[:, None], 1)[:, 0]
            found, _ = self._walk(block, at, self.layers[-1], beam)
            parts.append(np.where(found >= 0, self.order[found], -1))
        return np.concatenate(parts)

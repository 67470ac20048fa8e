"""A hierarchical navigable small-world graph over unit vectors.

Vectors enter in random order. Each links to some of its nearest among those before it,
spread over different directions, and they link back. The graph as it was at a sixteenth,
a 256th ... of its size is kept: these are the upper layers, in which a search finds its way
with few steps before it goes through the whole graph with a beam of the nearest so far.
Searches run side by side, one array operation for a step of all.
"""

from __future__ import annotations

import numpy as np

LINKS = 12  # that a new vector makes
MOST = 24  # that a vector keeps
BUILD_WIDTH = 48
SHRINK = 16  # each layer to the next
CELLS = 1 << 24  # of the table of visited vectors, for all searches that run together


class NavigableGraph:
    def __init__(self, vectors: np.ndarray, links: np.ndarray | None = None, layers: list[np.ndarray] | None = None):
        """``vectors`` have length 1; without ``links`` the graph is built."""
        self.vectors = vectors
        self.layers = layers or []  # the smallest first
        self.links = np.full((len(vectors), MOST), -1, np.int32) if links is None else links
        self._visited = np.zeros(0, np.int32)
        if links is None:
            self._build()

    def _build(self) -> None:
        n, done = len(self.vectors), 0
        snapshots = {n // SHRINK**k for k in range(1, 9)} - {0}
        while done < n:
            end = min(n, done + max(1, min(done, self.together(done + 1))), *[s for s in snapshots if s > done])
            self._insert(done, end)
            done = end
            if done in snapshots:
                self.layers.append(self.links[:done].copy())
        self._lead_everywhere()

    def _lead_everywhere(self) -> None:
        """Give vectors to which nothing links any more the place of one with other links,
        at a vector that they link to."""
        arriving = np.bincount(self.links[self.links >= 0], minlength=len(self.links))
        for lost in np.flatnonzero(arriving == 0).tolist():
            for near in self.links[lost][self.links[lost] >= 0].tolist():
                places = self.links[near]
                spare = np.flatnonzero((places < 0) | (arriving[places] > 1))
                if len(spare):
                    arriving[places[spare[-1]]] -= places[spare[-1]] >= 0
                    places[spare[-1]], arriving[lost] = lost, 1
                    break

    @staticmethod
    def together(size: int) -> int:
        return int(np.clip(CELLS // max(size, 1), 16, 1024))

    def _insert(self, begin: int, end: int) -> None:
        new = self.vectors[begin:end]
        near = new @ new.T
        near[np.triu_indices(len(new))] = -np.inf  # each meets those before it
        among = np.argsort(-near, axis=1)[:, :LINKS]
        ids, likeness = among + begin, np.take_along_axis(near, among, 1)
        if begin:
            old, old_likeness = self.search(new, min(BUILD_WIDTH, begin), begin)
            ids, likeness = np.hstack([old, ids]), np.hstack([old_likeness, likeness])
        chosen = self._spread(ids, likeness, LINKS)
        self.links[begin:end, : chosen.shape[1]] = chosen
        row, column = np.nonzero(chosen >= 0)
        self._link_back(row + begin, chosen[row, column])

    def _spread(self, ids: np.ndarray, likeness: np.ndarray, most: int) -> np.ndarray:
        """Of each row's candidates, up to ``most``: first those that are nearer to the
        vector than to any chosen before, then the nearest."""
        order = np.argsort(-likeness, axis=1)
        ids, likeness = np.take_along_axis(ids, order, 1), np.take_along_axis(likeness, order, 1)
        found = np.full((len(ids), min(most, ids.shape[1])), -1, np.int32)
        for i in range(0, len(ids), 1024):
            some, like = ids[i : i + 1024], likeness[i : i + 1024]
            vectors = self.vectors[some]
            between = vectors @ vectors.transpose(0, 2, 1)
            nearest, chosen = np.full(some.shape, -np.inf, np.float32), np.zeros(some.shape, bool)
            for j in range(some.shape[1]):
                take = (like[:, j] > nearest[:, j]) & (like[:, j] > -np.inf)
                chosen[:, j] = take
                np.maximum(nearest, between[:, j], out=nearest, where=take[:, None])
            best = np.argsort(-np.where(chosen, like + 4, like), axis=1, kind="stable")[:, :most]
            kept = np.take_along_axis(some, best, 1)
            found[i : i + 1024] = np.where(np.take_along_axis(like, best, 1) > -np.inf, kept, -1)
        return found

    def _link_back(self, source: np.ndarray, target: np.ndarray) -> None:
        likeness = np.einsum("ij,ij->i", self.vectors[source], self.vectors[target])
        order = np.lexsort((-likeness, target))
        source, target, likeness = source[order], target[order], likeness[order]
        nodes, first, count = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, count)
        row = np.repeat(np.arange(len(nodes)), count)
        nearest = place < MOST
        more = np.full((len(nodes), MOST), -1, np.int32)
        more[row[nearest], place[nearest]] = source[nearest]
        both = np.hstack([self.links[nodes], more])
        order = np.argsort(both < 0, axis=1, kind="stable")
        both = np.take_along_axis(both, order, 1)
        full = (both >= 0).sum(1) > MOST
        self.links[nodes[~full]] = both[~full, :MOST]
        if full.any():
            ids, own = both[full], self.vectors[nodes[full]]
            like = np.einsum("ijk,ik->ij", self.vectors[ids], own)
            self.links[nodes[full]] = self._spread(ids, np.where(ids >= 0, like, -np.inf), MOST)

    def search(self, queries: np.ndarray, width: int, size: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest vectors found for each query (or fewer, then -1) and their
        cosines, among the first ``size``."""
        size = len(self.vectors) if size is None else size
        ids, likeness = np.empty((len(queries), width), np.int64), np.empty((len(queries), width), np.float32)
        step = self.together(max(size, 16 * width))
        for i in range(0, len(queries), step):
            some = queries[i : i + step]
            start = np.zeros((len(some), 1), np.int64)
            for layer in self.layers:
                if len(layer) < size:
                    start = self._beam(layer, some, start, 4)[0][:, :1]
            ids[i : i + step], likeness[i : i + step] = self._beam(self.links[:size], some, start, width)
        return ids, likeness

    def _beam(self, links: np.ndarray, queries: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        b, n, at_once = len(queries), len(links), max(1, min(8, width // 8))
        if len(self._visited) < b * n:
            self._visited = np.zeros(b * n, np.int32)
        visited = self._visited
        ids, likeness = np.full((b, width), -1, np.int64), np.full((b, width), -np.inf, np.float32)
        ids[:, 0], likeness[:, 0] = start[:, 0], np.einsum("ij,ij->i", self.vectors[start[:, 0]], queries)
        open_ = np.zeros((b, width), bool)
        open_[:, 0] = True
        touched = [np.arange(b) * n + start[:, 0]]
        visited[touched[0]] = 1
        going = np.arange(b)
        while len(going):
            # The nearest that haven't been followed yet, some at a time.
            wanted = np.where(open_[going], likeness[going], -np.inf)
            pick = np.argpartition(-wanted, at_once - 1, axis=1)[:, :at_once] if width > at_once else np.argsort(-wanted, axis=1)[:, :at_once]
            real = np.take_along_axis(wanted, pick, 1) > -np.inf
            open_[going[:, None], pick] = False
            next_ = np.where(real[..., None], links[ids[going[:, None], pick]], -1).reshape(len(going), -1)
            row, column = np.nonzero(next_ >= 0)
            cell = going[row] * n + next_[row, column]
            new = visited[cell] == 0
            row, column, cell = row[new], column[new], cell[new]
            mark = np.arange(1, len(cell) + 1, dtype=np.int32)
            visited[cell] = mark
            once = visited[cell] == mark  # two may lead to the same
            row, column, cell = row[once], column[once], cell[once]
            touched.append(cell)
            found = np.full(next_.shape, -np.inf, np.float32)
            found[row, column] = np.einsum("ij,ij->i", self.vectors[next_[row, column]], queries[going[row]])
            all_ids = np.hstack([ids[going], next_])
            all_likeness = np.hstack([likeness[going], found])
            all_open = np.hstack([open_[going], found > -np.inf])
            best = np.argpartition(-all_likeness, width - 1, axis=1)[:, :width]
            ids[going] = np.take_along_axis(all_ids, best, 1)
            likeness[going] = np.take_along_axis(all_likeness, best, 1)
            open_[going] = left = np.take_along_axis(all_open, best, 1)
            going = going[left.any(1)]
        visited[np.concatenate(touched)] = 0
        order = np.argsort(-likeness, axis=1)
        likeness = np.take_along_axis(likeness, order, 1)
        return np.where(likeness > -np.inf, np.take_along_axis(ids, order, 1), -1), likeness

    def within(self, queries: np.ndarray, least: float, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, vector) found with a cosine of ``least`` or more. Where a beam
        holds nothing else, it is widened: there may be more."""
        pairs, left = [], np.arange(len(queries))
        while len(left):
            width = min(width, len(self.vectors))
            step = max(1, CELLS // (4 * width))
            again = []
            for i in range(0, len(left), step):
                some = left[i : i + step]
                ids, likeness = self.search(queries[some], width)
                full = (likeness[:, -1] >= least) & (width < len(self.vectors))
                row, column = np.nonzero((likeness >= least) & ~full[:, None])
                pairs.append((some[row], ids[row, column]))
                again.append(some[full])
            left, width = np.concatenate(again), 4 * width
        return tuple(np.concatenate(x) for x in zip(*pairs)) if pairs else (left, left)

    def audited_width(self, least: float, width: int = 32, recall: float = 0.99, sample: int = 256) -> int:
        """The width at which searches find ``recall`` of what all vectors hold. The queries
        are vectors of the graph, moved until they just reach the cosine ``least``."""
        random = np.random.default_rng(11)
        own = self.vectors[random.integers(len(self.vectors), size=sample)].astype(np.float64)
        away = random.standard_normal(own.shape)
        away -= (away * own).sum(1, keepdims=True) * own
        length = np.linalg.norm(away, axis=1, keepdims=True)
        cosine = min(1.0, least + 0.002)
        moved = cosine * own + np.sqrt(1 - cosine**2) * away / np.where(length > 0, length, 1)
        queries = moved.astype(np.float32)
        there = sum(int((queries[i : i + 16] @ self.vectors.T >= least).sum()) for i in range(0, sample, 16))
        while width < len(self.vectors) and len(self.within(queries, least, width)[0]) < recall * there:
            width *= 2
        return width

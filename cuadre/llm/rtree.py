"""Exact inner-product search in an R-tree packed by sort-tile-recursive (Leutenegger et al., 1997).

A bounding box gives lower and upper bounds on the product with a query along each axis, and their
sums bound every score in the box. Labels are indexed as an extra axis, so boxes can also be pruned
by label. Queries traverse the tree in batches, which makes each step a single matrix product.
"""

import heapq
from math import ceil
from typing import NamedTuple

import numpy as np

LEAF_ROWS = 256
FANOUT = 16

_UNSET = np.iinfo(np.int64).min
# Dtypes that sum integers exactly, fastest first, each with its exclusive magnitude limit.
_EXACT_DTYPE_LIMITS = ((np.float32, 2**24), (np.float64, 2**53), (np.int64, 2**62))


class Queries(NamedTuple):
    """A batch of queries for rows scoring in ``[lowest, highest]``, excluding ``own_id``."""

    own_id: np.ndarray
    label: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray
    vectors: np.ndarray


class Matches(NamedTuple):
    """The top matches per query. ``scored`` counts the query-row pairs that were evaluated."""

    query: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    scored: int


class _Level(NamedTuple):
    """One tree level: minimum bounding boxes (label on axis 0) and their child indices."""

    low: np.ndarray
    high: np.ndarray
    members: list[np.ndarray]

    @classmethod
    def around(cls, low: np.ndarray, high: np.ndarray, capacity: int) -> "_Level":
        members = partition_into_tiles(low / 2 + high / 2, capacity)
        return cls(
            np.stack([low[tile].min(0) for tile in members]),
            np.stack([high[tile].max(0) for tile in members]),
            members,
        )


def partition_into_tiles(points: np.ndarray, capacity: int) -> list[np.ndarray]:
    """Sort the points along one axis, split them into slabs, and recurse on the remaining axes.

    Every tile except the last is full, even when there are duplicate points.
    """

    def split(rows: np.ndarray, axis: int) -> list[np.ndarray]:
        n_tiles = ceil(len(rows) / capacity)
        if n_tiles == 1:
            return [rows]
        n_slabs = ceil(n_tiles ** (1 / (points.shape[1] - axis)))
        size = capacity * ceil(n_tiles / n_slabs)
        rows = rows[np.argsort(points[rows, axis], kind="stable")]
        starts = range(0, len(rows), size)
        return [
            tile
            for start in starts
            for tile in split(rows[start : start + size], axis + 1)
        ]

    return split(np.arange(len(points)), 0)


class RTree:
    """An index of one or more labelled integer vectors with distinct ids."""

    def __init__(
        self,
        ids: np.ndarray,
        labels: np.ndarray,
        vectors: np.ndarray,
        leaf_rows: int = LEAF_ROWS,
    ) -> None:
        self._ids = ids
        self._labels = labels
        self._vectors = vectors
        points = np.column_stack([labels, vectors])
        self._levels = [_Level.around(points, points, leaf_rows)]
        while len(self._levels) == 1 or len(self._levels[-1].members) > 1:
            self._levels.append(_Level.around(*self._levels[-1][:2], FANOUT))

    def search(self, queries: Queries, k: int, *, same_label: bool) -> Matches:
        """Return the top ``k`` rows by score for each query, breaking ties by smaller id.

        ``same_label`` selects rows with the query's label if true, or any other label if false.

        Boxes are visited best-first by upper bound. A box is pruned for a query if it is outside
        the query's score range or strictly below its current ``k``-th score. A box that ties is
        still visited because it may contain a smaller id.
        """
        dim = min(queries.vectors.shape[1], self._vectors.shape[1])
        query_vecs, row_vecs = _cast_to_exact_dtype(
            queries.vectors[:, :dim], self._vectors[:, :dim]
        )
        top_k, n_scored = _TopK(queries.lowest, k), 0

        def scan_leaf(rows: np.ndarray, active: np.ndarray) -> None:
            scores = (query_vecs[active] @ row_vecs[rows].T).astype(np.int64)
            in_range = (scores >= top_k.bar[active, None]) & (
                scores <= queries.highest[active, None]
            )
            query, row = np.nonzero(in_range)
            query, row, scores = active[query], rows[row], scores[query, row]
            eligible = (self._labels[row] == queries.label[query]) == same_label
            eligible &= self._ids[row] != queries.own_id[query]
            top_k.offer(query[eligible], self._ids[row[eligible]], scores[eligible])

        def enqueue(depth: int, boxes: np.ndarray, active: np.ndarray) -> None:
            low = self._levels[depth].low[boxes]
            high = self._levels[depth].high[boxes]
            axes = slice(1, dim + 1)
            min_scores, max_scores = _score_bounds(
                low[:, axes], high[:, axes], query_vecs[active]
            )
            may_match = (max_scores >= top_k.bar[active]) & (
                min_scores <= queries.highest[active]
            )
            may_match &= _may_match_label(
                low[:, :1], high[:, :1], queries.label[active], same_label
            )
            for box, mask, bound in zip(boxes.tolist(), may_match, max_scores):
                if mask.any():
                    entry = (-bound[mask].max(), depth, box, active[mask], bound[mask])
                    heapq.heappush(queue, entry)

        queue: list[tuple] = []
        enqueue(len(self._levels) - 1, np.arange(1), np.arange(len(query_vecs)))
        while queue:
            _, depth, box, active, bound = heapq.heappop(queue)
            active, members = (
                active[bound >= top_k.bar[active]],
                self._levels[depth].members[box],
            )
            if depth:
                enqueue(depth - 1, members, active)
            elif len(active):
                scan_leaf(members, active)
                n_scored += len(members) * len(active)
        query, rank = np.nonzero(top_k.scores != _UNSET)
        return Matches(
            query, top_k.ids[query, rank], top_k.scores[query, rank], n_scored
        )


class _TopK:
    """The running top ``k`` rows per query. ``bar`` is the minimum score for a new candidate."""

    def __init__(self, lowest: np.ndarray, k: int) -> None:
        self.scores = np.full((len(lowest), k), _UNSET)
        self.ids = np.zeros_like(self.scores)
        self.bar = lowest.copy()

    def offer(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        is_better = (scores > self.scores[query, -1]) | (ids < self.ids[query, -1])
        affected = np.unique(query[is_better])
        k = self.scores.shape[1]
        query = np.concatenate([affected.repeat(k), query[is_better]])
        ids = np.concatenate([self.ids[affected].ravel(), ids[is_better]])
        scores = np.concatenate([self.scores[affected].ravel(), scores[is_better]])
        order = np.lexsort((ids, ~scores, query))
        top_idx = order[np.searchsorted(query[order], affected)[:, None] + np.arange(k)]
        self.ids[affected], self.scores[affected] = ids[top_idx], scores[top_idx]
        self.bar[affected] = np.maximum(self.bar[affected], self.scores[affected, -1])


def _score_bounds(
    low: np.ndarray, high: np.ndarray, query_vecs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the inner product, each indexed by ``[box, query]``."""
    low = low.astype(query_vecs.dtype)
    high = high.astype(query_vecs.dtype)
    positive = np.maximum(query_vecs, 0).T
    negative = np.minimum(query_vecs, 0).T
    min_scores = low @ positive + high @ negative
    max_scores = high @ positive + low @ negative
    return min_scores.astype(np.int64), max_scores.astype(np.int64)


def _may_match_label(
    low: np.ndarray, high: np.ndarray, label: np.ndarray, same_label: bool
) -> np.ndarray:
    return (
        (low <= label) & (label <= high)
        if same_label
        else (low != label) | (high != label)
    )


def _cast_to_exact_dtype(
    query_vecs: np.ndarray, row_vecs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    bound = (
        np.abs(query_vecs, dtype=float) @ np.abs(row_vecs, dtype=float).max(0)
    ).max(initial=0)
    for dtype, limit in _EXACT_DTYPE_LIMITS:
        if bound < limit:
            return query_vecs.astype(dtype), row_vecs.astype(dtype)
    raise OverflowError(
        "scores would not fit in 64 bits; quantise with a smaller scale"
    )

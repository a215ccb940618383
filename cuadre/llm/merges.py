"""Apply ranked BPE merges with a segment tree, in O(n log n) for a piece of n symbols.

Leaf ``i`` encodes the pair starting at position ``i`` as ``rank * 2**32 + i``, and each internal
node holds the minimum of its children. The root is therefore the leftmost pair with the lowest
rank. A merge updates three leaves and their paths to the root, and merging stops when the root
holds no pair.
"""

from collections.abc import Sequence

import numpy as np

from cuadre.llm.batches import sizes_to_offsets

# Marks the position of a symbol that has been merged into its left neighbour.
TOMBSTONE = -1

_POSITIONS = 1 << 32
_NO_PAIR = 1 << 59
# Below this many pieces, a scalar loop is faster than vectorised merging.
_VECTORISE_THRESHOLD = 32


class Merges:
    """BPE merge rules, given as ``(left, right, merged)`` symbol ids in rank order."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]) -> None:
        self._rank_of = {
            (left, right): rank for rank, (left, right, _) in enumerate(rules)
        }
        self._merged = np.array([merged for _, _, merged in rules], np.int64)
        sorted_pairs = sorted(self._rank_of.items())
        self._pairs = np.array(
            [*(left * _POSITIONS + right for (left, right), _ in sorted_pairs), 1 << 62]
        )
        self._ranks = np.array([*(rank for _, rank in sorted_pairs), 0])

    def apply(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Apply merges within each concatenated piece, marking freed positions ``TOMBSTONE``."""
        offsets = sizes_to_offsets(sizes)
        merged = symbols.astype(np.int64)
        depths = np.frexp(sizes - 1)[1]
        for depth in np.unique(depths).tolist():
            pieces = np.flatnonzero(depths == depth)
            if len(pieces) < _VECTORISE_THRESHOLD:
                for start, end in zip(offsets[pieces], offsets[pieces + 1]):
                    merged[start:end] = self._merge_one(
                        merged[start:end].tolist(), 1 << depth
                    )
            else:
                indices = offsets[pieces, None] + np.arange((1 << depth) + 1)
                in_bounds = indices < offsets[pieces + 1, None]
                rows = np.where(in_bounds, merged.take(indices, mode="clip"), TOMBSTONE)
                merged[indices[in_bounds]] = self._merge_in_step(rows, depth)[in_bounds]
        return merged

    def _merge_one(self, symbols: list[int], n_leaves: int) -> list[int]:
        n_symbols, symbols = len(symbols), [*symbols, TOMBSTONE]
        prev_pos = list(range(-1, n_symbols))
        next_pos = list(range(1, n_symbols + 1))

        def encode_leaf(position: int) -> int:
            rank = self._rank_of.get((symbols[position], symbols[next_pos[position]]))
            return _NO_PAIR if rank is None else rank * _POSITIONS + position

        tree = [_NO_PAIR] * (2 * n_leaves)
        tree[n_leaves : n_leaves + n_symbols] = map(encode_leaf, range(n_symbols))
        for node in range(n_leaves - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while tree[1] != _NO_PAIR:
            rank, left = divmod(tree[1], _POSITIONS)
            right = next_pos[left]
            symbols[left], symbols[right] = int(self._merged[rank]), TOMBSTONE
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for position in (right, left, max(prev_pos[left], 0)):
                node = n_leaves + position
                min_value = encode_leaf(position)
                while node and tree[node] != min_value:
                    tree[node] = min_value
                    node, min_value = node >> 1, min(min_value, tree[node ^ 1])
        return symbols[:-1]

    def _merge_in_step(self, symbols: np.ndarray, depth: int) -> np.ndarray:
        """Vectorised ``_merge_one``, with one piece and one segment tree per row.

        Each iteration applies one merge to every row that still has a mergeable pair.
        """
        n_leaves = 1 << depth
        positions = np.broadcast_to(np.arange(n_leaves + 1), symbols.shape)
        prev_pos = np.maximum(positions - 1, 0)
        next_pos = positions + 1

        trees = np.empty((len(symbols), 2 * n_leaves), np.int64)
        trees[:, n_leaves:] = self._leaves(
            symbols[:, :-1], symbols[:, 1:], positions[:, :-1]
        )
        for width in (n_leaves >> level for level in range(1, depth + 1)):
            children = trees[:, 2 * width : 4 * width]
            trees[:, width : 2 * width] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

        # Indexing a flattened array is much cheaper than indexing by row and column.
        flat = symbols.ravel()
        nodes = trees.ravel()
        prev_pos = prev_pos.ravel()
        next_pos = next_pos.ravel()
        active_rows = np.arange(len(symbols))
        roots = trees[:, 1]
        while len(active_rows := active_rows[roots[active_rows] != _NO_PAIR]):
            row_offset = active_rows * (n_leaves + 1)
            tree_offset = active_rows * 2 * n_leaves
            rank, left = np.divmod(roots[active_rows], _POSITIONS)
            right = next_pos[row_offset + left]
            successor = next_pos[row_offset + right]
            flat[row_offset + left], flat[row_offset + right] = (
                self._merged[rank],
                TOMBSTONE,
            )
            next_pos[row_offset + left], prev_pos[row_offset + successor] = (
                successor,
                left,
            )

            changed = np.stack([right, left, prev_pos[row_offset + left]])
            node = n_leaves + changed
            pair_starts = row_offset + changed[1:]
            pairs = flat[pair_starts], flat[row_offset + next_pos[pair_starts]]
            nodes[tree_offset + node[0]] = _NO_PAIR
            nodes[tree_offset + node[1:]] = self._leaves(*pairs, changed[1:])
            flat_index = tree_offset + node
            for _ in range(depth):
                min_value = np.minimum(nodes[flat_index], nodes[flat_index ^ 1])
                node >>= 1
                flat_index = tree_offset + node
                nodes[flat_index] = min_value
        return flat.reshape(symbols.shape)

    def _leaves(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        pairs = left * _POSITIONS + right
        indices = np.searchsorted(self._pairs, pairs)
        values = self._ranks[indices] * _POSITIONS + positions
        return np.where(self._pairs[indices] == pairs, values, _NO_PAIR)

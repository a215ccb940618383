"""A log-frequency Bloom filter (Talbot and Osborne, 2007), which stores counts without their keys.

Each count is quantised to a log-scale level, and its key is inserted once for every level up to
that one. Lookups probe successive levels until the first miss. A stored key's level is never
underestimated; about 1% of probes are false positives, each overestimating it by one level.
"""

import numpy as np

from cuadre.llm.batches import splitmix64

BITS_PER_ENTRY = 12
# All bits of an entry are in the same 64-bit word, so a probe needs a single memory access.
_NUM_HASHES = 5
# Level n covers counts from 2**(n - 1) to 2**n - 1 and decodes to the midpoint of that range.
_COUNT_OF_LEVEL = np.concatenate([[0], 1.5 * 2.0 ** np.arange(63) - 0.5])


def quantise(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts)[1].astype(np.uint8)


def expected_counts(levels: np.ndarray) -> np.ndarray:
    return _COUNT_OF_LEVEL[levels]


def build_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a filter sized for the given distinct keys, as an array of 64-bit words."""
    levels = quantise(counts)
    words = np.zeros(int(levels.sum()) * BITS_PER_ENTRY // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(words, *_entries(keys, level, len(words)))
    return words


def read_levels(
    words: np.ndarray,
    keys: np.ndarray,
    starts: np.ndarray | int,
    sizes: np.ndarray | int,
) -> np.ndarray:
    """Look up each key's level (0 if absent) in its filter, ``words[start:start + size]``."""
    starts = np.broadcast_to(starts, keys.shape)
    sizes = np.broadcast_to(sizes, keys.shape)
    levels = np.zeros(len(keys), np.uint8)
    active_idx = np.flatnonzero(sizes)
    for level in range(1, len(_COUNT_OF_LEVEL)):
        if not len(active_idx):
            break
        word_idx, masks = _entries(keys[active_idx], level, sizes[active_idx])
        active_idx = active_idx[words[starts[active_idx] + word_idx] & masks == masks]
        levels[active_idx] = level
    return levels


def _entries(
    keys: np.ndarray, level: int, size: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask for each key at the given level."""
    hashes = splitmix64(keys.astype(np.uint64) + np.uint64(level << 32))
    masks = np.zeros_like(hashes)
    for shift in range(0, 6 * _NUM_HASHES, 6):
        masks |= np.uint64(1) << (hashes >> shift & 63)
    return (hashes >> 33).astype(np.int64) * size >> 31, masks

"""Select the words and character n-grams for which a classifier learns an embedding.

There are too few labels to learn them all, so the vocabulary is limited to those that a G-test
associates with the positive class, plus the most frequent words as context. Out-of-vocabulary
entries share row 0 of their embedding table.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from cuadre.llm import batches
from cuadre.llm.batches import Words

GRAM_BYTES = (4, 6, 8)
# G statistic threshold, equivalent to a p-value of about 1e-6.
MIN_EVIDENCE = 24.0
# An n-gram is counted in up to this many distinct words per text, so stems need fewer examples.
MIN_WORDS_PER_GRAM = 5
# Allow one context word per this many positive examples; more would cause overfitting.
EXAMPLES_PER_CONTEXT_WORD = 50

_BUCKETS = 1 << 22
# N-grams use about 100x the memory of their text, so the text is processed in chunks of this size.
_SPELLING_BATCH_BYTES = 1 << 17
_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
)


class Spellings(NamedTuple):
    """Each distinct word's encoding: its row indices in the word and n-gram embedding tables."""

    word_rows: np.ndarray
    gram_rows: np.ndarray
    gram_offsets: np.ndarray

    def of(self, word_ids: np.ndarray) -> "Spellings":
        ngram_indices, counts = batches.select_segments(self.gram_offsets, word_ids)
        return Spellings(
            self.word_rows[word_ids],
            self.gram_rows[ngram_indices],
            batches.sizes_to_offsets(counts),
        )

    @property
    def gram_owners(self) -> np.ndarray:
        return batches.segment_ids(np.diff(self.gram_offsets))


class Vocabulary(NamedTuple):
    """The hash buckets of the words and n-grams that have an embedding."""

    words: np.ndarray
    grams: np.ndarray

    @classmethod
    def choose(cls, texts: pa.Array, is_positive: np.ndarray) -> "Vocabulary":
        word_counts, ngram_counts = np.zeros((2, 2, _BUCKETS), np.int32)
        for chunk in batches.slice_by_bytes(texts, _SPELLING_BATCH_BYTES):
            words = tokenize_words(texts[chunk])
            labels = is_positive[chunk].astype(int)
            text_ids, word_ids = _pairs(
                batches.segment_ids(words.counts), words.ids, times=1
            )
            _update_bucket_counts(
                word_counts, labels[text_ids], _hash_words(words.distinct)[word_ids]
            )

            ngram_word_ids, buckets = _hash_ngrams(words.distinct)
            offsets = batches.sizes_to_offsets(
                np.bincount(ngram_word_ids, minlength=len(words.distinct))
            )
            ngram_indices, counts = batches.select_segments(offsets, word_ids)
            text_ids, ngram_buckets = _pairs(
                np.repeat(text_ids, counts),
                buckets[ngram_indices],
                times=MIN_WORDS_PER_GRAM,
            )
            _update_bucket_counts(ngram_counts, labels[text_ids], ngram_buckets)

        class_sizes = np.bincount(is_positive.astype(int), minlength=2)
        seen_buckets = np.flatnonzero(word_counts.any(0))
        buckets_by_frequency = seen_buckets[
            np.argsort(-word_counts[:, seen_buckets].sum(0), kind="stable")
        ]
        context_buckets = buckets_by_frequency[
            : class_sizes[1] // EXAMPLES_PER_CONTEXT_WORD
        ]
        return cls(
            np.union1d(
                _find_significant_buckets(word_counts, class_sizes), context_buckets
            ),
            _find_significant_buckets(ngram_counts, class_sizes * MIN_WORDS_PER_GRAM),
        )

    def spell(self, distinct_words: pa.Array) -> Spellings:
        ngram_rows = [np.empty(0, np.int32)]
        counts = [[]]
        row_by_bucket = _build_embedding_index(self.grams)
        for chunk in batches.slice_by_bytes(distinct_words, _SPELLING_BATCH_BYTES):
            word_ids, buckets = _hash_ngrams(distinct_words[chunk])
            rows = row_by_bucket[buckets]
            ngram_rows.append(rows[rows > 0])
            counts.append(
                np.bincount(word_ids[rows > 0], minlength=chunk.stop - chunk.start)
            )
        word_rows = _build_embedding_index(self.words)[_hash_words(distinct_words)]
        offsets = batches.sizes_to_offsets(np.concatenate(counts))
        return Spellings(word_rows, np.concatenate(ngram_rows), offsets)


def tokenize_words(texts: pa.Array) -> Words:
    """Lowercase the texts and split them into words on whitespace and ASCII punctuation."""
    data, offsets = batches.utf8_bytes(pc.utf8_lower(texts))
    buffers = pa.py_buffer(offsets), pa.py_buffer(
        data.tobytes().translate(_PUNCTUATION_TO_SPACE)
    )
    return Words.of(pa.LargeStringArray.from_buffers(len(texts), *buffers))


def _find_significant_buckets(counts: np.ndarray, trials: np.ndarray) -> np.ndarray:
    """Return the buckets significantly overrepresented in the positive class, using a G-test."""
    buckets = np.flatnonzero(counts[1])
    observed = np.stack([counts[:, buckets], trials[:, None] - counts[:, buckets]])
    expected = observed.sum(1, keepdims=True) * trials[:, None] / max(trials.sum(), 1)
    g_statistic = 2 * (observed * np.log((observed + 1e-9) / (expected + 1e-9))).sum(
        (0, 1)
    )
    return buckets[(g_statistic >= MIN_EVIDENCE) & (observed[0, 1] > expected[0, 1])]


def _update_bucket_counts(
    counts: np.ndarray, labels: np.ndarray, buckets: np.ndarray
) -> None:
    np.add.at(counts.reshape(-1), labels * _BUCKETS + buckets, np.int32(1))


def _pairs(
    first: np.ndarray, second: np.ndarray, times: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pair two arrays element-wise, keeping at most ``times`` occurrences of each pair."""
    packed = np.concatenate([np.full(times, -1), np.sort(first << 32 | second)])
    return np.divmod(packed[times:][packed[times:] != packed[:-times]], 1 << 32)


def _hash_words(distinct_words: pa.Array) -> np.ndarray:
    return (batches.hash_strings(distinct_words) % _BUCKETS).astype(np.int64)


def _hash_ngrams(distinct_words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word id and hash bucket of every n-gram, in word order.

    Words are padded with spaces to mark their boundaries.
    """
    data, offsets = batches.utf8_bytes(
        pc.binary_join_element_wise("", distinct_words.cast(pa.string()), "", " ")
    )
    word_ids = batches.segment_ids(np.diff(offsets))
    byte_windows = sliding_window_view(np.pad(data, (0, 8)), 8)[:-1].copy().view("<u8")
    ngrams = byte_windows & np.array(
        [(1 << 8 * size) - 1 for size in GRAM_BYTES], np.uint64
    )
    in_bounds = (offsets[word_ids + 1] - np.arange(len(data)))[:, None] >= GRAM_BYTES
    return np.repeat(word_ids, in_bounds.sum(1)), (
        batches.splitmix64(ngrams[in_bounds]) % _BUCKETS
    ).astype(np.int64)


def _build_embedding_index(vocab_buckets: np.ndarray) -> np.ndarray:
    """Map each bucket to its embedding table row; out-of-vocabulary buckets map to row 0."""
    rows = np.zeros(_BUCKETS, np.int32)
    rows[vocab_buckets] = np.arange(1, len(vocab_buckets) + 1)
    return rows

"""Helpers for vectorized NumPy processing of Arrow text batches, a few megabytes at a time."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from cuadre.llm.expressions import valid_utf8_text

SLICE_BYTES = 2 << 20


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split a batch at row boundaries so that memory use scales with slice size, not batch size."""
    sizes = pc.binary_length(texts).to_numpy()
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // max_bytes, prepend=-1)
    )
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    ]


def text_column(func: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply ``func`` to the text column as an Arrow UDF that returns one value per row."""

    @arrow_udf(result_type)
    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slice_by_bytes(texts)]
        )

    return apply_in_slices(valid_utf8_text())


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Mapping[str, pa.Array]],
    columns_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each slice of texts and return ``doc_id`` plus the computed columns."""

    def apply_in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                columns = func(batch["text"][row_slice])
                yield pa.record_batch({"doc_id": batch["doc_id"][row_slice], **columns})

    texts_df = docs.select(col("doc_id").cast("bigint"), valid_utf8_text())
    return texts_df.mapInArrow(apply_in_slices, f"doc_id bigint, {columns_ddl}")


class Words(NamedTuple):
    """Dictionary-encoded words. Text ``i`` is ``distinct[ids[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        words, offsets = split_words(texts)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def joined(cls, parts: Sequence["Words"]) -> "Words":
        """Concatenate the parts without deduplicating: a shared word has one id per part."""
        id_offsets = sizes_to_offsets([len(part.distinct) for part in parts]).tolist()
        return cls(
            pa.concat_arrays([part.distinct for part in parts]),
            np.concatenate(
                [part.ids + offset for part, offset in zip(parts, id_offsets)]
            ),
            sizes_to_offsets(np.concatenate([part.counts for part in parts])),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and each text's start offset."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(is_nonempty),
        sizes_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()],
    )


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and each string's start offset."""
    offsets = sizes_to_offsets(pc.binary_length(strings).to_numpy())
    data = pa.concat_arrays([strings]).buffers()[2] or b""
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the SplitMix64 finalizer, which is bijective."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets (prefix sums), followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def segment_positions(sizes: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def select_segments(
    offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat element indices and the sizes of the selected segments."""
    sizes = offsets[indices + 1] - offsets[indices]
    return np.repeat(offsets[indices], sizes) + segment_positions(sizes), sizes


class Windows(NamedTuple):
    """Sliding windows covering every element of each segment. Empty segments have no windows."""

    owner: np.ndarray
    start: np.ndarray
    length: np.ndarray
    width: int

    @classmethod
    def over(cls, offsets: np.ndarray, width: int, stride: int) -> "Windows":
        sizes = np.diff(offsets)
        counts = np.where(sizes > 0, 1 - (-np.maximum(sizes - width, 0) // stride), 0)
        segment_idx = segment_ids(counts)
        start = offsets[segment_idx] + segment_positions(counts) * stride
        return cls(
            segment_idx,
            start,
            np.minimum(offsets[segment_idx + 1] - start, width),
            width,
        )

    def read(
        self, values: np.ndarray, indices: np.ndarray | slice, padding: int
    ) -> np.ndarray:
        """Gather the values of the selected windows into a padded ``[position, window]`` array."""
        position = np.arange(self.width)[:, None]
        window_values = values.take(self.start[indices] + position, mode="clip")
        return np.where(position < self.length[indices], window_values, padding)

    def in_batches(self, size: int) -> list[slice]:
        return [
            slice(offset, offset + size) for offset in range(0, len(self.start), size)
        ]

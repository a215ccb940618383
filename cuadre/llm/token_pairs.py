"""Encode texts with two tokenizers and align the tokens by byte offset.

Neither tokenizer produces a token that spans a word and the following space. Texts are therefore
split at those boundaries, and each distinct chunk in a batch is encoded and aligned only once.
"""

import json
import re
from collections.abc import Iterable, Sequence
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cuadre.llm.batches import Words, sizes_to_offsets, slice_by_bytes, utf8_bytes
from cuadre.llm.spills import ID_BITS, pair_keys

# The character that represents a space in a SentencePiece vocabulary.
SPACE_MARK = "▁"
# Bytes that map to themselves in a byte-level vocabulary. The rest map in order from U+0100.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_CHUNKS_PER_CALL = 64
_BATCH_BYTES = 256 << 10


class TokenizerPair(NamedTuple):
    """A byte-level BPE (side A) and a SentencePiece BPE (side B), with each token's bytes."""

    a_definition: str
    b_definition: bytes
    a_bytes: pa.Array
    b_bytes: pa.Array

    @classmethod
    def load(cls, byte_level_json: str, sentencepiece_model: str) -> "TokenizerPair":
        """Load both tokenizer files, rejecting any for which splitting at spaces is unsafe."""
        a_definition = Path(byte_level_json).read_text(encoding="utf-8")
        b_definition = Path(sentencepiece_model).read_bytes()
        a_bytes = _byte_level_tokens(a_definition)
        b_bytes = _piece_tokens(b_definition)
        if max(len(a_bytes), len(b_bytes)) > 1 << ID_BITS:
            raise ValueError(f"a vocabulary may have at most {1 << ID_BITS} tokens")
        return cls(a_definition, b_definition, pa.array(a_bytes), pa.array(b_bytes))


class Alignments(NamedTuple):
    """Per-chunk alignments. A chunk is ``faithful`` if it round-trips; if not, it has no tokens."""

    faithful: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    # The packed id pair of every link (two overlapping tokens), in chunk order.
    links: np.ndarray
    groups: pa.Array


def split_at_spaces(texts: pa.Array) -> Words:
    """Prefix each non-empty text with a space and split it into dictionary-encoded chunks.

    Each chunk is a space followed by at least one more character.
    """
    prefixed = pc.if_else(
        pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
    )
    data, offsets = utf8_bytes(prefixed)
    spaces = np.flatnonzero(data == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[~_after_white_space(data, spaces)]] = True
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = _strings_from_offsets(data, boundaries).dictionary_encode()
    return Words(
        chunks.dictionary,
        chunks.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )


class Aligner:
    """Aligns the output of two tokenizers, keeping both loaded for the lifetime of a task."""

    def __init__(self, pair: TokenizerPair) -> None:
        self._pair = pair
        self._a = Tokenizer.from_str(pair.a_definition)
        self._a.encode_special_tokens = True
        self._a.no_truncation()
        self._a.no_padding()
        self._b = SentencePieceProcessor(model_proto=pair.b_definition)
        self._a_sizes = pc.binary_length(pair.a_bytes).to_numpy()
        self._b_sizes = pc.binary_length(pair.b_bytes).to_numpy()

    def align(self, chunks: pa.Array) -> Alignments:
        results = [
            self._align(chunks[batch])
            for batch in slice_by_bytes(chunks, _BATCH_BYTES) or [slice(0)]
        ]
        *numeric_fields, groups = zip(*results)
        return Alignments(
            *map(np.concatenate, numeric_fields), pa.concat_arrays(groups)
        )

    def _align(self, chunks: pa.Array) -> Alignments:
        b_ids, is_lossless = self._encode_b(chunks)
        a_ids = self._encode_a(chunks.filter(is_lossless))
        a_ends = self._a_sizes[a_ids].cumsum()
        b_ends = self._b_sizes[b_ids].cumsum()
        # Exactly one pair of tokens overlaps between consecutive token boundaries from either side.
        link_ends = np.flatnonzero(np.bincount(np.concatenate([a_ends, b_ends])))
        a_idx = np.searchsorted(a_ends, link_ends)
        b_idx = np.searchsorted(b_ends, link_ends)
        is_group_end = a_ends[a_idx] == b_ends[b_idx]

        chunk_offsets = sizes_to_offsets(
            pc.binary_length(chunks).to_numpy() * is_lossless
        )
        n_a, n_b, n_groups, n_links = (
            np.diff(np.searchsorted(ends, chunk_offsets, side="right"))
            for ends in (a_ends, b_ends, link_ends[is_group_end], link_ends)
        )
        sides = [
            join_segments(
                pa.array(ids).cast(pa.large_string()),
                np.append(0, idx[is_group_end] + 1),
                ",",
            )
            for ids, idx in ((a_ids, a_idx), (b_ids, b_idx))
        ]
        groups = pc.binary_join_element_wise(*sides, pa.scalar("|", pa.large_string()))
        links = pair_keys(a_ids[a_idx], b_ids[b_idx])
        serialised_groups = join_segments(groups, sizes_to_offsets(n_groups), ";")
        return Alignments(
            is_lossless, n_a, n_b, n_groups, n_links, links, serialised_groups
        )

    def _encode_a(self, chunks: pa.Array) -> np.ndarray:
        """Encode chunks in batches, starting a new batch after any chunk ending in whitespace."""
        data, offsets = utf8_bytes(chunks)
        is_boundary = _after_white_space(data, offsets)
        is_boundary[::_CHUNKS_PER_CALL] = is_boundary[-1] = True
        batches = _strings_from_offsets(data, offsets[is_boundary]).to_pylist()
        return _flatten(
            self._a.encode(batch, add_special_tokens=False).ids for batch in batches
        )

    def _encode_b(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of chunks that round-trip exactly, and a mask of those chunks."""
        encoded = self._b.encode(
            pc.utf8_slice_codeunits(chunks, 1).to_pylist(), num_threads=1
        )
        ids = _flatten(encoded)
        sizes = np.fromiter(map(len, encoded), np.int64)
        decoded = join_segments(
            self._pair.b_bytes.take(ids), sizes_to_offsets(sizes), ""
        )
        is_lossless = pc.equal(decoded, chunks.cast(pa.binary())).to_numpy(
            zero_copy_only=False
        )
        return ids[is_lossless.repeat(sizes)], is_lossless


def join_segments(strings: pa.Array, offsets: np.ndarray, separator: str) -> pa.Array:
    """Join the strings between each pair of consecutive offsets with ``separator``."""
    segments = pa.LargeListArray.from_arrays(offsets, strings)
    return pc.binary_join(segments, pa.scalar(separator, strings.type))


def _flatten(lists: Iterable[Sequence[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(lists), np.int64)


def _strings_from_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _after_white_space(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Check whether the two bytes before each position could end a whitespace character."""
    suffixes = np.zeros((256, 256), bool)
    for *lead, last in (
        chr(code).encode() for code in range(0x3001) if chr(code).isspace()
    ):
        suffixes[lead[-1] if lead else slice(None), last] = True
    if not len(data):
        return np.zeros(len(positions), bool)
    return suffixes[
        data.take(positions - 2, mode="clip"), data.take(positions - 1, mode="clip")
    ]


def _byte_level_tokens(definition: str) -> list[bytes]:
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    only_special = all(token["special"] for token in config["added_tokens"])
    if config["normalizer"] or not splits_words or not only_special:
        raise ValueError(
            "side A must be a byte-level BPE without a normaliser or added words"
        )
    non_printable = [byte for byte in range(256) if byte not in _PRINTABLE]
    byte_decoder = dict(enumerate(non_printable, 0x100))
    id_to_token = {
        token_id: token for token, token_id in config["model"]["vocab"].items()
    }
    tokens = (id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1))
    return [token.translate(byte_decoder).encode("latin-1") for token in tokens]


def _piece_tokens(definition: bytes) -> list[bytes]:
    model = SentencePieceProcessor(model_proto=definition)
    pieces = model.id_to_piece(list(range(len(model))))
    if any(map(re.compile(f"[^{SPACE_MARK}]{SPACE_MARK}").search, pieces)):
        raise ValueError("side B must have no piece that spans two words")
    return [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(i)
            else piece.replace(SPACE_MARK, " ").encode()
        )
        for i, piece in enumerate(pieces)
    ]

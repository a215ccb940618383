"""Vectorised normalisation and pre-tokenization of word arrays.

The standard word-level tokenizer pipeline handles most characters independently of their context.
Its result is cached for each such character, which avoids calling the tokenizer for every word.
"""

import unicodedata
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cuadre.llm.batches import sizes_to_offsets, utf8_bytes

# The pipeline config, in tokenizer file format, that ``PlainWords`` reproduces exactly.
WORD_LEVEL_STEPS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}

# Values match the piece count of "a" + 2 * character: 1 for a letter, 2 a symbol, 3 a digit.
_SPACE, _LETTER, _SIGN, _DIGIT, _CONTEXTUAL, _UNSEEN = range(6)
# Hangul jamo and letters outside the Basic Multilingual Plane can compose like combining marks.
_BASIC_PLANE = 0x10000
_JAMO = range(0x1100, 0x1200)


class PlainWords:
    """Pre-tokenizer for plain words, which contain no context-dependent characters."""

    def __init__(
        self,
        normalise: Callable[[str], str],
        pre_tokenize: Callable[[str], list],
        special_tokens: Iterable[str],
    ) -> None:
        self._normalise = normalise
        self._cut = pre_tokenize
        self._openers = {"'", *(token[:1] for token in special_tokens)}
        self._kinds = np.full(_BASIC_PLANE + 1, _UNSEEN, np.uint8)
        self._kinds[_JAMO] = self._kinds[_BASIC_PLANE] = _CONTEXTUAL
        self._normal = np.zeros(_BASIC_PLANE, "<u2")

    def cut(self, words: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Return a mask of the plain words, their pieces, and their offsets into the pieces."""
        text = utf8_bytes(words)[0].tobytes().decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        char_classes = self._kinds_of(code_points)
        sizes = pc.utf8_length(words).to_numpy()
        word_starts = sizes_to_offsets(sizes)
        is_plain = np.ones(len(words), bool)
        is_plain[
            np.searchsorted(
                word_starts[1:], np.flatnonzero(char_classes == _CONTEXTUAL), "right"
            )
        ] = 0

        starts_piece = char_classes == _DIGIT
        starts_piece[1:] |= char_classes[1:] != char_classes[:-1]
        starts_piece[word_starts[:-1]] = True
        keep_mask = np.repeat(is_plain, sizes) & (char_classes != _SPACE)
        normalised = (
            self._normal[code_points[keep_mask]].tobytes().decode("utf-16-le").encode()
        )
        char_offsets = np.flatnonzero(
            (np.frombuffer(normalised, np.uint8) & 0xC0) != 0x80
        )
        piece_offsets = np.append(
            char_offsets[starts_piece[keep_mask]], len(normalised)
        )
        buffers = pa.py_buffer(piece_offsets), pa.py_buffer(normalised)
        pieces = pa.LargeStringArray.from_buffers(len(piece_offsets) - 1, *buffers)
        return (
            is_plain,
            pieces,
            sizes_to_offsets(starts_piece & keep_mask)[
                word_starts[np.append(is_plain, True)]
            ],
        )

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        is_unseen = self._kinds.take(code_points, mode="clip") == _UNSEEN
        for code_point in np.unique(code_points[is_unseen]).tolist():
            character = chr(code_point)
            normalised = self._normalise(character)
            if (
                len(normalised) != 1
                or character in self._openers
                or _may_compose(character)
            ):
                self._kinds[code_point] = _CONTEXTUAL
            else:
                self._normal[code_point] = ord(normalised)
                pieces = self._cut(normalised)
                self._kinds[code_point] = (
                    len(self._cut("a" + 2 * normalised)) if pieces else _SPACE
                )
        return self._kinds.take(code_points, mode="clip")


def _may_compose(character: str) -> bool:
    """Return whether the character is a combining mark, is unassigned, or changes under NFC."""
    is_mark_or_unassigned = unicodedata.category(character) in ("Mn", "Mc", "Me", "Cn")
    return is_mark_or_unassigned or not unicodedata.is_normalized("NFC", character)

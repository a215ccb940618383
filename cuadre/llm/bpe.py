"""Byte-pair encoding (BPE) and decoding with a pretrained byte-level vocabulary.

BPE merges are implemented in ``merges``. The ``tokenizers`` package is used only for normalisation
and pre-tokenization, because those steps must match its Unicode tables. Where possible, ``pieces``
vectorises them across many words using the package's per-character results.
"""

import json
import re
from collections.abc import Callable
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from cuadre.llm.batches import map_texts, sizes_to_offsets, utf8_bytes
from cuadre.llm.merges import TOMBSTONE, Merges
from cuadre.llm.pieces import WORD_LEVEL_STEPS, PlainWords

# Limits for each Python worker's word and piece caches: entry count and longest cached string.
MEMO_WORDS = 200_000
MEMO_WORD_LENGTH = 24

# A piece never spans a word and its trailing whitespace, so it is safe to split a text there. Skip
# the split if the preceding two bytes could be the end of a Unicode whitespace character.
_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
_WIDE_SPACES = [c.encode() for c in map(chr, range(0x80, 0x3001)) if c.isspace()]
_MAY_END_SPACE = np.tile(_IS_SPACE, (256, 1))
_MAY_END_SPACE[
    [space[-2] for space in _WIDE_SPACES], [space[-1] for space in _WIDE_SPACES]
] = True


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``(doc_id, token_ids)`` for every row, including those with duplicate or null ids.

    Null or empty text yields no tokens. Special tokens are recognised in the text but never added,
    and no truncation or padding is applied. ``tokenizer_file`` is read on the driver.
    """
    get_codec = _broadcast_codec(docs.sparkSession, tokenizer_file)
    return map_texts(
        docs,
        lambda texts: {"token_ids": get_codec().encode(texts)},
        "token_ids array<int>",
    )


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``(doc_id, decoded)`` for each row of ``token_ids``, skipping null and unknown ids."""
    get_codec = _broadcast_codec(encoded.sparkSession, tokenizer_file)

    @arrow_udf("string")
    def decode_udf(token_ids: pa.Array) -> pa.Array:
        return get_codec().decode(token_ids)

    return encoded.select("doc_id", decode_udf("token_ids").alias("decoded"))


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode and decode in a single pass, returning ``(doc_id, token_ids, decoded)``."""
    get_codec = _broadcast_codec(docs.sparkSession, tokenizer_file)

    def encode_and_decode(texts: pa.Array) -> dict[str, pa.Array]:
        token_ids = get_codec().encode(texts)
        return {"token_ids": token_ids, "decoded": get_codec().decode(token_ids)}

    return map_texts(docs, encode_and_decode, "token_ids array<int>, decoded string")


class _TokenCache:
    """Cache of packed token ids, keyed by string."""

    def __init__(self) -> None:
        self._ids: dict[str, bytes] = {}

    def recall(
        self, keys: pa.Array, encode: Callable[[pa.Array], list[bytes]]
    ) -> pa.Array:
        """Return the packed token ids for distinct strings, encoding only the cache misses."""
        strings = keys.to_numpy(zero_copy_only=False).tolist()
        results = list(map(self._ids.get, strings))
        misses = [index for index, ids in enumerate(results) if ids is None]
        if len(self._ids) + len(misses) > MEMO_WORDS:
            # Frequent words tend to be cached first, so evict the newer half.
            self._ids = dict(islice(self._ids.items(), MEMO_WORDS // 2))
        for index, ids in zip(misses, encode(keys.take(np.array(misses, np.int64)))):
            results[index] = ids
            if len(strings[index]) <= MEMO_WORD_LENGTH:
                self._ids[strings[index]] = ids
        return pa.array(results, pa.large_binary())


class _Codec:
    """Encoder and decoder for one tokenizer spec. Token ids are packed as 32-bit integers."""

    def __init__(self, spec: dict) -> None:
        model = spec["model"]
        ids = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = Merges(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        )
        # Token id of each byte-level character by code point: row 0 mid-piece, row 1 piece-final.
        self._symbols = np.array(
            [
                [ids.get(chr(c) + suffix, 0) for c in range(512)]
                for suffix in ("", word_suffix)
            ]
        )
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._around_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(json.dumps(spec | empty_model))
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._cut = tokenizer.pre_tokenizer.pre_tokenize_str
        self._plain = None
        if all(spec[name] == step for name, step in WORD_LEVEL_STEPS.items()):
            self._plain = PlainWords(self._normalise, self._cut, self._special)
        self._words = _TokenCache()
        self._pieces = _TokenCache()
        self._characters = np.array(list(map(ord, _byte_characters())), np.uint16)

        self._restores_bytes = spec["decoder"] is not None
        char_to_byte = dict(zip(_byte_characters(), range(256)))
        id_to_bytes = {
            token_id: (
                bytes(map(char_to_byte.get, token))
                if self._restores_bytes
                else token.encode()
            )
            for token, token_id in ids.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._special.items()
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )
        self._known = np.append(
            self._spellings.is_valid().to_numpy(zero_copy_only=False), False
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        data, text_starts = utf8_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(_IS_SPACE[data[2:]]) + 2
        is_boundary[spaces] = ~_MAY_END_SPACE[data[spaces - 2], data[spaces - 1]]
        is_boundary[text_starts] = True
        word_starts = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(word_starts), pa.py_buffer(data)
        words = pa.LargeStringArray.from_buffers(
            len(word_starts) - 1, *buffers
        ).dictionary_encode()

        packed, offsets = utf8_bytes(self._ids_of(words.dictionary).take(words.indices))
        offsets = offsets[np.searchsorted(word_starts, text_starts)] // 4
        return pa.ListArray.from_arrays(offsets.astype(np.int32), packed.view(np.int32))

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode token ids to text, or to space-separated tokens if the spec has no decoder."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        in_vocab = self._known[ids.clip(-1, len(self._spellings))]
        offsets = sizes_to_offsets(in_vocab)[
            sizes_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        ]
        tokens = pa.LargeListArray.from_arrays(
            offsets, self._spellings.take(ids[in_vocab])
        )
        joined = pc.binary_join(tokens, b"" if self._restores_bytes else b" ")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids for distinct words.

        Plain words are cached by piece, so case and punctuation variants share cache entries.
        """
        if self._plain is None:
            return self._words.recall(words, self._encode_words)
        is_plain, pieces, word_offsets = self._plain.cut(words)
        pieces = pieces.dictionary_encode()
        piece_ids = self._pieces.recall(pieces.dictionary, self._encode_pieces).take(
            pieces.indices
        )
        ids_by_word = pa.LargeListArray.from_arrays(word_offsets, piece_ids)
        plain_ids = pc.binary_join(ids_by_word, pa.scalar(b"", pa.large_binary()))
        fallback_ids = self._words.recall(words.filter(~is_plain), self._encode_words)
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([plain_ids, fallback_ids]).take(indices)

    def _encode_pieces(self, pieces: pa.Array) -> list[bytes]:
        data, starts = utf8_bytes(pieces)
        return self._merge(
            self._symbols_of(self._characters[data], starts), starts, starts
        )

    def _encode_words(self, words: pa.Array) -> list[bytes]:
        pieces, word_offsets, special_ids = [], [0], {}
        for word in words.to_numpy(zero_copy_only=False):
            for index, part in enumerate(self._around_special.split(word)):
                if index % 2:
                    # Use a one-symbol placeholder for the special token; its id is set below.
                    special_ids[len(pieces)] = self._special[part]
                    pieces.append("?")
                else:
                    pieces += [piece for piece, _ in self._cut(self._normalise(part))]
            word_offsets.append(len(pieces))

        starts = sizes_to_offsets(np.fromiter(map(len, pieces), np.int64))
        code_points = np.frombuffer("".join(pieces).encode("utf-16-le"), "<u2")
        symbols = self._symbols_of(code_points, starts)
        symbols[starts[list(special_ids)]] = list(special_ids.values())
        return self._merge(symbols, starts, starts[word_offsets])

    def _symbols_of(self, code_points: np.ndarray, starts: np.ndarray) -> np.ndarray:
        symbols = self._symbols[0, code_points]
        symbols[starts[1:] - 1] = self._symbols[1, code_points[starts[1:] - 1]]
        return symbols

    def _merge(
        self, symbols: np.ndarray, starts: np.ndarray, splits: np.ndarray
    ) -> list[bytes]:
        """Apply BPE merges to the pieces at ``starts`` and slice the packed ids at ``splits``."""
        merged = self._merges.apply(symbols, np.diff(starts))
        packed = merged[merged != TOMBSTONE].astype(np.int32).tobytes()
        byte_offsets = 4 * sizes_to_offsets(merged != TOMBSTONE)[splits]
        return [packed[start:end] for start, end in pairwise(byte_offsets.tolist())]


def _broadcast_codec(spark: SparkSession, tokenizer_file: str) -> Callable[[], _Codec]:
    """Broadcast the tokenizer file and return a getter that lazily builds one codec per worker.

    The codec and its caches are reused across tasks.
    """
    spec_json = Path(tokenizer_file).read_text(encoding="utf-8")
    _validate_tokenizer_spec(json.loads(spec_json))
    broadcast = spark.sparkContext.broadcast({"source": spec_json})

    def get_codec() -> _Codec:
        if "codec" not in broadcast.value:
            broadcast.value["codec"] = _Codec(json.loads(broadcast.value["source"]))
        return broadcast.value["codec"]

    return get_codec


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    decoder_type = (spec["decoder"] or {}).get("type", "ByteLevel")
    if (model["type"], last_step.get("type"), decoder_type) != (
        "BPE",
        "ByteLevel",
        "ByteLevel",
    ):
        raise ValueError("the tokenizer must be a byte-level BPE")
    if any(re.search(r"\s", token["content"]) for token in spec["added_tokens"]):
        raise ValueError("added tokens must not hold white space")
    unsupported = [
        (model, ("dropout", "continuing_subword_prefix", "ignore_merges")),
        (last_step, ("add_prefix_space",)),
        *[
            (token, ("single_word", "lstrip", "rstrip"))
            for token in spec["added_tokens"]
        ],
        *[
            (token, ("normalized",))
            for token in spec["added_tokens"]
            if spec["normalizer"]
        ],
    ]
    if enabled := sorted(
        {name for part, names in unsupported for name in names if part.get(name)}
    ):
        raise ValueError(f"unsupported tokenizer options: {', '.join(enabled)}")


def _byte_characters() -> list[str]:
    """Return the byte-to-Unicode table: visible bytes map to themselves, others from U+0100 up."""
    substitutes = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]

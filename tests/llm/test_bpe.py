import hashlib
import json
import os
import random
from itertools import pairwise
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cuadre.llm import bpe, queries
from cuadre.llm.corpus import read_table
from cuadre.llm.merges import TOMBSTONE, Merges
from cuadre.operators.rows import create_local_df
from tests.llm.support import EDGE_CASE_ROWS, collect_by_id, make_corpus, collect_ids

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
WORD_LEVEL = str(TOKENIZER_DIR / "word_bpe_49k.json")
BYTE_LEVEL = str(TOKENIZER_DIR / "byte_bpe_50k.json")


def reference_bpe_merge(symbols, merges):
    ranked_pairs = list(merges)
    while candidates := [
        (ranked_pairs.index(p), pos)
        for pos, p in enumerate(pairwise(symbols))
        if p in merges
    ]:
        rank, pos = min(candidates)
        symbols = [*symbols[:pos], merges[ranked_pairs[rank]], *symbols[pos + 2 :]]
    return symbols


def generate_edge_case_texts():
    rng = random.Random(0)
    fragments = [
        *" \t\n\r\x0b\x1c\x85\xa0    \u3000​᠎́ª'!1٣",
        *(
            "  ",
            "'s",
            "'LL",
            "don",
            "Σ",
            "ǅ",
            "ß",
            "한",
            "한",
            "<|endoftext|>",
            "<|",
            "𝔘",
        ),
        "<|startoftext|>",
    ]
    random_texts = ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    code_points = [*range(0xD800), *range(0xE000, 0x20000, 7)]
    return [
        *random_texts,
        "".join(map(chr, code_points)),
        " ".join(map(chr, code_points)),
    ]


symbol_strategy = st.integers(0, 3)


@pytest.mark.parametrize("copies", [1, 40])
@settings(deadline=None)
@given(
    pieces=st.lists(st.lists(symbol_strategy, min_size=1, max_size=40), max_size=5),
    merges=st.dictionaries(
        st.tuples(symbol_strategy, symbol_strategy), symbol_strategy
    ),
)
def test_merges_leftmost_lowest_rank_pair_first(pieces, merges, copies):
    symbols = np.array([symbol for piece in pieces * copies for symbol in piece], int)
    sizes = np.array([len(piece) for piece in pieces * copies], int)
    merged = Merges([(*pair, merged_id) for pair, merged_id in merges.items()]).apply(
        symbols, sizes
    )
    expected = [
        symbol for piece in pieces for symbol in reference_bpe_merge(piece, merges)
    ]
    assert merged[merged != TOMBSTONE].tolist() == expected * copies


@pytest.mark.parametrize("file", [WORD_LEVEL, BYTE_LEVEL])
def test_token_ids_and_decoded_text_match_tokenizers_library(spark, file):
    rows = [*EDGE_CASE_ROWS, *enumerate(generate_edge_case_texts())]
    actual = bpe.round_trip(make_corpus(spark, rows), file).collect()
    assert collect_ids(actual) == collect_ids(rows)
    tokenizer = Tokenizer.from_file(file)
    texts = dict(rows)
    for doc_id, token_ids, decoded in actual:
        assert (
            token_ids
            == tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids
        )
        assert decoded == tokenizer.decode(token_ids, skip_special_tokens=False)


def assert_encoding_matches_library(spec, *batches):
    codec = bpe._Codec(spec)
    tokenizer = Tokenizer.from_str(json.dumps(spec))
    for texts in batches:
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert codec.encode(pa.array(texts)).to_pylist() == expected


@pytest.fixture
def word_level():
    return json.loads(Path(WORD_LEVEL).read_text(encoding="utf-8"))


def test_each_piece_is_merged_once_regardless_of_case_and_punctuation(word_level):
    variants = [
        convert_case(word)
        for word in ("ledger", "año", "счёт")
        for convert_case in (str.title, str.upper)
    ]
    texts = [f"{variant} {variant}, ({variant})\n{variant}." for variant in variants]
    with patch.object(
        Merges, "apply", autospec=True, side_effect=Merges.apply
    ) as apply_spy:
        assert_encoding_matches_library(word_level, texts[::2], texts[1::2])
    symbol_count = sum(len(call.args[1]) for call in apply_spy.call_args_list)
    assert symbol_count == len("ledgerañoсчёт,().".encode())


def test_pre_tokenization_matches_library_next_to_letters_punctuation_and_digits(
    word_level,
):
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x10100)])
    texts = [f"{c}E{c}{c}={c}1{c}가{c}" for c in characters]
    assert_encoding_matches_library(
        word_level, texts, [""], [" "], ["it's"], ["a", "b", "", "!", "?"]
    )


def test_encoding_respects_custom_pre_tokenizer(word_level):
    word_level["pre_tokenizer"]["pretokenizers"][0]["pattern"] = {"Regex": r"\S+"}
    assert_encoding_matches_library(word_level, ["Paid 2025, in full."])


def test_byte_level_round_trip_is_lossless(spark):
    decoded_df = bpe.decode(
        bpe.encode(make_corpus(spark, EDGE_CASE_ROWS), BYTE_LEVEL), BYTE_LEVEL
    )
    assert dict(decoded_df.collect()) == {
        doc_id: text or "" for doc_id, text in EDGE_CASE_ROWS
    }


def test_null_arrays_and_unknown_ids_decode_to_empty_strings(spark):
    rows = [(1, None), (2, []), (3, [0, None, -5, 10**6, 0])]
    encoded_df = create_local_df(spark, rows, "doc_id bigint, token_ids array<int>")
    assert dict(bpe.decode(encoded_df, BYTE_LEVEL).collect()) == {1: "", 2: "", 3: "!!"}


def test_empty_input_returns_no_rows(spark):
    assert bpe.round_trip(make_corpus(spark, []), WORD_LEVEL).collect() == []


def test_rejects_unsupported_tokenizer_config(spark, tmp_path):
    spec = json.loads(Path(BYTE_LEVEL).read_text(encoding="utf-8"))
    spec["model"]["dropout"] = 0.1
    (tmp_path / "noisy.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="dropout"):
        bpe.encode(make_corpus(spark, []), str(tmp_path / "noisy.json"))


def test_digests_cover_every_document(spark, sample_data):
    actual = collect_by_id(queries.token_digests(spark, sample_data))
    tokenizer = Tokenizer.from_file(WORD_LEVEL)
    for doc in read_table(spark, sample_data, "documents").collect():
        ids = tokenizer.encode(doc.text, add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
        assert actual[doc.doc_id] == (doc.doc_id, len(ids), *digests)

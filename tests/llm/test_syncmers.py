import base64
import random
import re
from functools import reduce

import pytest
import xxhash
from pyspark.sql.functions import arrays_overlap, col

from cuadre.llm import syncmers
from cuadre.operators.rows import create_local_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_corpus,
    collect_ids,
    generate_text,
)
from tests.support.plans import get_formatted_plan


def split_into_pieces(text):
    return re.findall("[^aeiouAEIOU05]*[aeiouAEIOU05]|.+", " ".join(text.split()))


def closed_syncmer_offsets(pieces, k, s):
    unsigned_hashes = [
        reduce(
            lambda seed, piece: xxhash.xxh64_intdigest(piece.encode(), seed),
            pieces[i : i + s],
            42,
        )
        for i in range(len(pieces) - s + 1)
    ]
    smer_hashes = [h - 2**64 * (h >> 63) for h in unsigned_hashes]
    windows = [smer_hashes[i : i + k - s + 1] for i in range(len(pieces) - k + 1)]
    return [
        i for i, window in enumerate(windows) if min(window) in (window[0], window[-1])
    ]


def make_pairs(spark, text_pairs):
    pairs_df = create_local_df(
        spark,
        [(n, *pair) for n, pair in enumerate(text_pairs)],
        "pair_id int, a string, b string",
    )
    first = syncmers.anchors(col("a"))
    second = syncmers.anchors(col("b"))
    return pairs_df.select("pair_id", first.alias("first"), second.alias("second"))


@pytest.mark.parametrize(("k", "s"), [(6, 2), (4, 3), (8, 3), (3, 1)])
def test_anchors_are_closed_syncmers(spark, k, s):
    rows = [
        *((n, generate_text(n, seed=n)) for n in (0, 1, 5, 6, 7, 9, 400)),
        (1000, "la \n" * 20),
    ]
    results = collect_by_id(
        syncmers.fingerprint_documents(make_corpus(spark, rows), k=k, s=s)
    )
    for doc_id, text in rows:
        padded = [""] * (k - 1) + split_into_pieces(text) + [""] * (k - 1)
        offsets = [anchor.offset + k - 1 for anchor in results[doc_id].anchors]
        assert offsets == closed_syncmer_offsets(padded, k, s) != []


def test_short_shared_passage_yields_common_anchor_in_any_context(spark):
    length = 2 * syncmers.KMER_PIECES - syncmers.INNER_PIECES - 1
    passages = [
        "".join(split_into_pieces(generate_text(20, seed=n))[:length])
        for n in range(40)
    ]
    text_pairs = [
        [f"{padding * 30}{passage}{padding * 9}" for padding in ("be", "zo")]
        for passage in passages
    ]
    overlap_df = make_pairs(spark, text_pairs).select(
        arrays_overlap("first.hash", "second.hash")
    )
    assert {row[0] for row in overlap_df.collect()} == {True}


def test_jaccard_similarity_and_digest_reflect_text_overlap(spark):
    text = generate_text(600, seed=1)
    other_text = generate_text(600, seed=2)
    cjk_text = "".join(chr(0x4E00 + n * 7) for n in range(300))
    half_overlap_pairs = [(text, f"{text} {other_text}"), (cjk_text, cjk_text[:150])]
    text_pairs = [(text, text), (None, ""), *half_overlap_pairs, (text, other_text)]
    first, second = col("first"), col("second")
    result_df = make_pairs(spark, text_pairs).select(
        syncmers.jaccard_similarity(first, second),
        syncmers.digest(first) == syncmers.digest(second),
    )
    similarities, digests_equal = zip(*result_df.collect())
    assert similarities == pytest.approx((1, 1, 0.5, 0.5, 0), abs=0.08)
    assert digests_equal == (True, True, False, False, False)


def test_short_and_unspaced_texts_are_similar_only_to_their_edits(spark):
    # Random bytes generated as synthetic test data.
    blob, other_blob = (
        base64.b64encode(random.Random(n).randbytes(2250)).decode() for n in (1, 2)
    )
    words = generate_text(27, seed=1).split()
    text_pairs = [
        ("seven quiet herons crossed overhead", "seven quiet herons crosWinter came"),
        (blob, blob[:2000] + other_blob[:1000]),
        (blob, f"{generate_text(150, seed=2)} {blob[1001:]}"),
        (" ".join(words[:26]), " ".join(words)),
        ("seven quiet herons crossed overhead", "Winter came early this year"),
        (blob, other_blob),
    ]
    result_df = make_pairs(spark, text_pairs).select(
        syncmers.jaccard_similarity(col("first"), col("second"))
    )
    similarities = [row[0] for row in result_df.collect()]
    overlap_ratio = len(split_into_pieces(blob[1001:])) / len(
        split_into_pieces(f"{generate_text(150, seed=2)} {blob}")
    )
    assert similarities[:4] == pytest.approx([0.4, 0.5, overlap_ratio, 1], abs=0.2)
    assert similarities[4:] == [0, 0]


def test_locates_shifted_passage_in_both_texts(spark):
    passage = generate_text(100, seed=3)
    text_pairs = [
        (
            f"{generate_text(20, seed=4)} {passage}",
            f"{generate_text(70, seed=5)} {passage} {generate_text(9, seed=6)}",
        )
    ]
    (result,) = syncmers.find_shared_passages(make_pairs(spark, text_pairs)).collect()
    first_start, second_start = (
        len(split_into_pieces(generate_text(*prefix_args)))
        for prefix_args in ((20, 4), (70, 5))
    )
    assert result.second_offset - result.first_offset == second_start - first_start
    assert 0 <= result.first_offset - first_start <= 4
    assert 0 <= len(split_into_pieces(passage)) - result.pieces <= 8


def test_fingerprints_edge_case_rows_without_python_udfs(spark):
    fingerprints_df = syncmers.fingerprint_documents(make_corpus(spark, EDGE_CASE_ROWS))
    results = collect_by_id(fingerprints_df)
    assert collect_ids(fingerprints_df) == collect_ids(EDGE_CASE_ROWS)
    assert results[901].anchors == results[902].anchors != results[905].anchors
    assert (
        results[907].anchors[-1].offset
        > len(split_into_pieces(dict(EDGE_CASE_ROWS)[907])) - 10
    )
    assert "Python" not in get_formatted_plan(fingerprints_df)
    assert syncmers.fingerprint_documents(make_corpus(spark, [])).collect() == []

import math
import re
from collections import Counter

import numpy as np
import pytest

from cuadre.llm import bloom, queries
from cuadre.llm.language_model import (
    CONTEXT_PRIOR,
    CONTEXT_WEIGHT,
    score_texts,
    train_language_model,
)
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, collect_ids, generate_text

TRAINING_ROWS = [
    *EDGE_CASE_ROWS,
    *((n, generate_text(60, seed=n % 25)) for n in range(40)),
]
SCORING_ROWS = [
    *TRAINING_ROWS,
    (50, generate_text(200, seed=50)),
    (51, "never seen before"),
]


def tokenize(text):
    return [*re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower()), b""]


def extract_ngrams(text, order):
    padded = [b""] * (order - 1) + tokenize(text)
    return [tuple(padded[i : i + order]) for i in range(len(padded) - order + 1)]


def reference_score(text, counts, order, normaliser):
    """Compute the model's score from quantised counts, without Bloom filter false positives."""

    def get_quantised_count(ngram):
        return 1.5 * 2 ** (counts[ngram].bit_length() - 1) - 0.5 if counts[ngram] else 0

    score = 0
    for position, ngram in enumerate(extract_ngrams(text, order)):
        probability = (get_quantised_count(ngram[-1:]) + 1) / normaliser
        for n in range(2, order + 1):
            context_count = get_quantised_count(ngram[-n:-1] if position else (b"",))
            weight = CONTEXT_WEIGHT / (context_count + CONTEXT_PRIOR)
            probability = (
                weight * get_quantised_count(ngram[-n:])
                + (1 - weight * context_count) * probability
            )
        score += math.log10(probability)
    return score


def test_bloom_filter_never_undercounts_and_rarely_overcounts():
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(2**64, size=(2, 50_000), dtype=np.uint64)
    counts = rng.zipf(1.8, len(keys))
    bloom_filter = bloom.build_filter(keys, counts)
    level_errors = bloom.read_levels(bloom_filter, keys, 0, len(bloom_filter)).astype(
        int
    ) - bloom.quantise(counts)
    assert level_errors.min() == 0 and (level_errors > 0).mean() < 0.02
    assert (
        bloom.read_levels(bloom_filter, absent_keys, 0, len(bloom_filter)) > 0
    ).mean() < 0.02
    assert bloom.expected_counts(bloom.quantise(np.arange(5))).tolist() == [
        0,
        1,
        2.5,
        2.5,
        5.5,
    ]


def test_adjacent_32_bit_keys_rarely_collide():
    keys = np.arange(0, 100_000, 2, dtype=np.uint32)
    bloom_filter = bloom.build_filter(keys, np.full(len(keys), 8))
    assert bloom.read_levels(bloom_filter, keys, 0, len(bloom_filter)).min() == 4
    assert (
        bloom.read_levels(bloom_filter, keys + 1, 0, len(bloom_filter)) > 0
    ).mean() < 0.02


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_reference_within_tolerance(spark, order):
    model = train_language_model(
        make_corpus(spark, TRAINING_ROWS), order=order, tokens_per_shard=9000
    )
    actual = score_texts(
        make_corpus(spark, SCORING_ROWS), model, common_words=50
    ).collect()
    assert collect_ids(actual) == collect_ids(SCORING_ROWS)

    ngram_counts = Counter(
        g
        for _, text in TRAINING_ROWS
        for n in range(order)
        for g in extract_ngrams(text, n + 1)
    )
    token_counts = Counter(
        token for _, text in TRAINING_ROWS for token in tokenize(text)
    )
    normaliser = token_counts.total() + len(token_counts) + 1
    texts = dict(SCORING_ROWS)
    assert model.train_tokens == token_counts.total()
    for row in actual:
        train_counts = [token_counts[token] for token in tokenize(texts[row.doc_id])]
        assert (row.n_tokens, row.n_known) == (
            len(train_counts),
            np.count_nonzero(train_counts),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 1) / normaliser) for c in train_counts)
        )
        expected = reference_score(texts[row.doc_id], ngram_counts, order, normaliser)
        assert row.score == pytest.approx(expected, rel=0.02, abs=3)


def test_scores_match_with_and_without_broadcast(spark):
    model = train_language_model(
        make_corpus(spark, TRAINING_ROWS), order=3, tokens_per_shard=9000
    )
    broadcast_scores, shuffle_scores = (
        sorted(
            score_texts(
                make_corpus(spark, SCORING_ROWS), model, max_broadcast_bytes=size
            ).collect(),
            key=str,
        )
        for size in (1 << 30, 0)
    )
    assert shuffle_scores == broadcast_scores


def test_empty_tables(spark):
    model = train_language_model(make_corpus(spark, []))
    assert score_texts(make_corpus(spark, []), model).collect() == []
    assert score_texts(make_corpus(spark, [(1, "a b")]), model).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]


def test_model_outperforms_baseline_on_held_out_documents(spark, large_data):
    scores = (
        queries.language_model_scores(spark, large_data).filter("held_out").collect()
    )
    assert sum(row.base_score for row in scores) < sum(row.score for row in scores) < 0

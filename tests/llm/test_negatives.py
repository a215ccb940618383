import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from cuadre.llm import negatives
from cuadre.llm.negatives import mine_hard_negatives
from cuadre.llm.rtree import Queries, RTree, partition_into_tiles
from cuadre.operators.rows import create_local_df
from tests.support.compare import collect_tuples
from tests.support.plans import get_formatted_plan
from tests.support.session import NO_BROADCAST_CONF, configured

CONFLICTING_COLUMNS = (
    "vector",
    "score",
    "rank",
    "shard",
    "block",
    "row",
    "anchor_id",
    "a.b",
)


def run_negative_mining(spark, rows, **settings):
    df = create_local_df(
        spark, rows, "vec_id bigint, label int, embedding array<double>"
    )
    df = df.repartition(3).select(
        "*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    )
    return mine_hard_negatives(df, col("vec_id") % 10 == 0, **settings)


def brute_force_negatives(rows):
    valid_rows = {}
    for vec_id, label, vector in rows:
        if None not in (vec_id, label, vector, *(vector or [])) and all(
            map(math.isfinite, vector)
        ):
            row = (label, [math.floor(256 * x) for x in vector])
            valid_rows[vec_id] = min(row, valid_rows.get(vec_id, row))
    for anchor in (vec_id for vec_id in valid_rows if vec_id % 10 == 0):
        label, vector = valid_rows[anchor]
        scores = {
            n: sum(x * y for x, y in zip(vector, row[1]))
            for n, row in valid_rows.items()
        }
        ranked = sorted(set(valid_rows) - {anchor}, key=lambda n: (-scores[n], n))
        for positive in [n for n in ranked if valid_rows[n][0] == label][:5]:
            pos_score = scores[positive]
            candidates = [n for n in ranked if valid_rows[n][0] != label]
            hard_negatives = [
                n
                for n in candidates
                if 50 * pos_score <= 100 * scores[n] <= 95 * pos_score
            ]
            for rank, negative in enumerate(hard_negatives[:3], 1):
                yield anchor, positive, rank, negative, pos_score, scores[negative]


def generate_random_rows(count):
    """Generate coarse vectors so many scores tie. A third are duplicates; half share one label."""
    rng = random.Random(0)

    def make_vector(n):
        return [0.25] * 6 if n % 3 == 0 else [rng.randint(-3, 3) / 7 for _ in range(6)]

    return [
        (n, rng.choice([0, 0, 0, 1, 2, -3]), make_vector(n)) for n in range(-20, count)
    ]


EDGE_CASE_ROWS = [
    (None, 0, [1.0] * 6),
    (5000, None, [1.0] * 6),
    (5010, 0, None),
    (5020, 0, [1.0, None]),
    (5030, 0, [math.nan] * 6),
    (5040, 0, [-math.inf] * 6),
    (5050, 0, []),
    (5060, 1, [0.5]),
    (5070, 1, [0.3] * 9),
    (5080, 77, [0.3] * 6),
    (5090, 2, [0.4] * 6),
    (5090, 2, [0.4] * 6),
    (5090, 1, [-0.4] * 6),
]


@pytest.mark.parametrize("settings", [{}, {"shard_rows": 150, "block_rows": 60}])
def test_matches_brute_force_regardless_of_partitioning(spark, settings):
    rows = generate_random_rows(900) + EDGE_CASE_ROWS
    with configured(
        spark,
        NO_BROADCAST_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"},
    ):
        result_df = run_negative_mining(spark, rows, **settings)
        assert (
            sorted(collect_tuples(result_df))
            == sorted(brute_force_negatives(rows))
            != []
        )
    assert "Cartesian" not in get_formatted_plan(
        result_df
    ) and "Broadcast" not in get_formatted_plan(result_df)


def test_multi_wave_search_returns_same_rows_with_fewer_partial_results(
    spark, monkeypatch
):
    rows = generate_random_rows(900) + EDGE_CASE_ROWS
    original_search = negatives._search_shard
    expected = sorted(brute_force_negatives(rows))

    def count_partial_results(wave_growth):
        emitted_rows = spark.sparkContext.accumulator(0)

        def search_spy(*args):
            matches = original_search(*args)
            emitted_rows.add(len(matches))
            return matches

        monkeypatch.setattr(negatives, "_search_shard", search_spy)
        result_df = run_negative_mining(
            spark, rows, shard_rows=16, wave_growth=wave_growth
        )
        assert sorted(collect_tuples(result_df)) == expected
        return emitted_rows.value

    three_wave_count = count_partial_results(4)
    single_wave_count = count_partial_results(64)
    assert len(expected) < three_wave_count < single_wave_count / 3


def test_score_bounds_are_inclusive_and_exclude_likely_false_negatives(spark):
    labelled_scores = [
        (0, 1),
        (0, 100),
        (1, 96),
        (1, 95),
        (1, 50),
        (1, 49),
        (0, -100),
        (1, -60),
    ]
    rows = [
        (n, label, [float(score)]) for n, (label, score) in enumerate(labelled_scores)
    ]
    assert sorted(collect_tuples(run_negative_mining(spark, rows, scale=1))) == [
        (0, 1, 1, 3, 100, 95),
        (0, 1, 2, 4, 100, 50),
    ]


@pytest.mark.parametrize("rows", [[], [(0, 1, [1.0])], [(1, 1, [1.0]), (2, 1, [1.0])]])
def test_returns_empty_result_without_rows_positives_or_anchors(spark, rows):
    assert collect_tuples(run_negative_mining(spark, rows)) == []


def test_tiles_are_full_and_contain_each_point_once():
    for points in (
        np.random.default_rng(0).normal(size=(1000, 2)),
        np.zeros((1000, 70)),
    ):
        tiles = partition_into_tiles(points, 16)
        assert sorted(np.concatenate(tiles)) == list(range(1000))
        assert [len(tile) for tile in tiles] == [16] * 62 + [8]


@pytest.mark.parametrize("size", [100, 100_000, 300_000_000])
@pytest.mark.parametrize("same_label", [False, True])
def test_rtree_search_is_exact_across_magnitudes_and_prunes_most_candidates(
    size, same_label
):
    rng = np.random.default_rng(1)
    ids = rng.permutation(8000)
    labels = rng.integers(0, 4, 8000)
    vectors = rng.integers(-size, size, (8000, 3))
    scores = vectors[:40] @ vectors.T
    upper_bounds = scores.max(1) // 10 * 8
    queries = Queries(
        ids[:40], labels[:40], upper_bounds // 2, upper_bounds, vectors[:40]
    )
    result = RTree(ids, labels, vectors, leaf_rows=8).search(
        queries, 3, same_label=same_label
    )

    for n, row in enumerate(scores):
        eligible = (
            (row >= upper_bounds[n] // 2) & (row <= upper_bounds[n]) & (ids != ids[n])
        )
        eligible &= (labels == labels[n]) == same_label
        query_mask = result.query == n
        ranked = sorted(zip(-row[eligible], ids[eligible]))
        assert (
            list(zip(-result.scores[query_mask], result.ids[query_mask])) == ranked[:3]
        )
    assert result.scored < scores.size / 10


def test_search_raises_on_int64_score_overflow():
    ones = np.ones(1, np.int64)
    large_vectors = np.full((1, 4), 2**40)
    with pytest.raises(OverflowError):
        RTree(ones, ones, large_vectors).search(
            Queries(ones, ones, ones, ones, large_vectors), 1, same_label=True
        )

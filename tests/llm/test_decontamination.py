import math
import random
import re
from collections import Counter
from functools import reduce

import pytest
import xxhash
from pyspark.sql.functions import col

from cuadre.llm import decontamination
from cuadre.llm.decontamination import drop_contaminated, find_leaks
from cuadre.operators.rows import create_local_df
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, collect_ids, generate_text
from tests.support.compare import collect_tuples
from tests.support.plans import get_formatted_plan

INSTRUCTION = "Answer the following question with one word only:"
BENCHMARK_ITEMS = [
    *((n, generate_text(12 + 9 * n, seed=100 + n)) for n in range(8)),
    *((n, f"{INSTRUCTION} {generate_text(30, seed=100 + n)}") for n in range(8, 11)),
    (11, None),
    (12, "too short"),
    (0, generate_text(12, seed=100)),
]


def make_benchmark(spark, items=BENCHMARK_ITEMS):
    return create_local_df(spark, items, "item_id bigint, text string")


def hash_shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return [
        reduce(
            lambda seed, word: xxhash.xxh64_intdigest(word.encode(), seed),
            words[i : i + 5],
            42,
        )
        for i in range(len(words) - 4)
    ]


def reference_simhash(hashes):
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def brute_force_window_matches(rows, min_similarity, radius):
    shingles_by_item = {
        item_id: hash_shingles(text)
        for item_id, text in BENCHMARK_ITEMS
        if hash_shingles(text)
    }
    doc_freq = Counter(
        shingle
        for item_shingles in shingles_by_item.values()
        for shingle in set(item_shingles)
    )

    def sum_idf_weights(counts):
        return sum(
            n * math.ceil(math.log1p(len(shingles_by_item) / (doc_freq[s] or 1)) * 1e6)
            for s, n in counts.items()
        )

    for doc_id, text in rows:
        doc_shingles = hash_shingles(text)
        for item_id, item_shingles in shingles_by_item.items():
            matches = []
            for start in range(max(len(doc_shingles) - len(item_shingles), 0) + 1):
                window = doc_shingles[start : start + len(item_shingles)]
                window_counts = Counter(window)
                item_counts = Counter(item_shingles)
                similarity = sum_idf_weights(
                    window_counts & item_counts
                ) / sum_idf_weights(window_counts | item_counts)
                if similarity >= min_similarity:
                    if (
                        reference_simhash(window) ^ reference_simhash(item_shingles)
                    ).bit_count() <= radius:
                        matches.append((-similarity, start, len(window) + 4))
            if matches:
                neg_similarity, start, num_words = min(matches)
                yield doc_id, item_id, -neg_similarity, start, num_words


def generate_contaminated_rows():
    rng, rows = random.Random(3), []
    for n in range(66):
        words = BENCHMARK_ITEMS[n % 11][1].split()
        if n // 11 in (1, 2):
            words[rng.randrange(len(words))] = "changed"
        if n // 11 in (3, 4):
            words = words[: len(words) - n % 5]
        padding = [
            generate_text(rng.randrange(40) * (n // 11 != 4), seed=2 * n + side)
            for side in (0, 1)
        ]
        rows.append((n, f"{padding[0]} {' | '.join(words).upper()}\n{padding[1]}"))
    return rows


@pytest.mark.parametrize(("min_similarity", "radius"), [(0.8, 14), (0.5, 9)])
def test_find_leaks_matches_brute_force_search(spark, min_similarity, radius):
    rows = generate_contaminated_rows()
    leaks_df = find_leaks(
        make_corpus(spark, rows),
        make_benchmark(spark),
        min_similarity=min_similarity,
        radius=radius,
    )
    expected = sorted(brute_force_window_matches(rows, min_similarity, radius))
    assert sorted(collect_tuples(leaks_df)) == expected
    assert {similarity < 1 for _, _, similarity, _, _ in expected} == {True, False}
    assert "Python" not in get_formatted_plan(leaks_df)


def test_default_radius_detects_edits_with_largest_hamming_distance(spark):
    def find_farthest_edit(text):
        # Generate synthetic edits by replacing the third word.
        words = text.split()
        fingerprint = reference_simhash(hash_shingles(text))
        edits = [" ".join([*words[:2], f"changed{n}", *words[3:]]) for n in range(300)]
        return max(
            edits,
            key=lambda edit: (
                reference_simhash(hash_shingles(edit)) ^ fingerprint
            ).bit_count(),
        )

    edits = [find_farthest_edit(text) for _, text in BENCHMARK_ITEMS[:11]]
    rows = [*generate_contaminated_rows(), *enumerate(edits, 100)]
    expected = sorted(brute_force_window_matches(rows, 0.8, radius=64))
    assert len(list(brute_force_window_matches(rows, 0.8, radius=14))) < len(expected)
    leaks_df = find_leaks(make_corpus(spark, rows), make_benchmark(spark))
    assert sorted(collect_tuples(leaks_df)) == expected
    assert "Python" not in get_formatted_plan(
        leaks_df
    ) and "bit_count" in get_formatted_plan(leaks_df)


def test_document_containing_entire_benchmark_is_searched_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "CHUNK_STARTS", 1)
    benchmark_text = " ".join(text for _, text in BENCHMARK_ITEMS[:11])
    rows = [
        (n, f"{generate_text(n, seed=n)} {benchmark_text}") for n in range(0, 75, 5)
    ]
    leaks_df = find_leaks(make_corpus(spark, rows), make_benchmark(spark))
    assert sorted(collect_tuples(leaks_df)) == sorted(
        brute_force_window_matches(rows, 0.8, radius=64)
    )


@pytest.mark.parametrize("most_rows", [63, 64, 20_000])
def test_simhash_with_packed_counters_matches_per_bit_reference(spark, most_rows):
    rng = random.Random(4)
    groups = [
        [rng.getrandbits(64) - 2**63 for _ in range(size)] for size in (1, 2, 7, 62, 63)
    ]
    groups += [[-1] * most_rows, [0] * most_rows]
    hashes_df = create_local_df(
        spark, [(n, h) for n, g in enumerate(groups) for h in g], "n int, h bigint"
    )
    actual = (
        hashes_df.groupBy("n")
        .agg(decontamination.simhash(col("h"), most_rows))
        .collect()
    )
    assert [fingerprint % 2**64 for _, fingerprint in sorted(actual)] == [
        reference_simhash(group) for group in groups
    ]


def test_drops_only_contaminated_rows_when_benchmark_is_not_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_ROWS", 0)
    clean_rows = [
        *EDGE_CASE_ROWS,
        (1, f"{INSTRUCTION} {generate_text(30, seed=1)}"),
        (2, "too shortly"),
    ]
    leaked_text = BENCHMARK_ITEMS[3][1]
    contaminated_rows = [
        (1, leaked_text),
        (None, leaked_text),
        (2, "too short"),
        (3, f"{generate_text(20_000, seed=3)} {leaked_text}"),
    ]
    docs_df = make_corpus(spark, [*clean_rows, *contaminated_rows])
    clean_df = drop_contaminated(docs_df, make_benchmark(spark))
    assert clean_df.columns == docs_df.columns
    assert collect_ids(clean_df) == collect_ids(clean_rows)


def test_items_shorter_than_a_shingle_match_whole_lines_or_documents(spark):
    items = [
        *enumerate(
            ["Zugzwang?", "name the red planet", "?!", "one two three four five"], 1
        )
    ]
    rows = [
        (1, "zugzwang"),
        (2, f"{generate_text(30, seed=1)}\nNAME the red planet!\nname the red planet"),
        (3, "name the blue planet, or name the red"),
        (4, "one two three four five:\nzugzwang"),
        (5, "Name the red\nplanet"),
        (6, "black is in zugzwang"),
    ]
    leaks_df = find_leaks(
        make_corpus(spark, [*EDGE_CASE_ROWS, *rows]), make_benchmark(spark, items)
    )
    assert sorted(collect_tuples(leaks_df)) == [
        (1, 1, 1.0, 0, 1),
        (2, 2, 1.0, 30, 4),
        (4, 1, 1.0, 5, 1),
        (4, 4, 1.0, 0, 5),
        (5, 2, 1.0, 0, 4),
    ]
    assert "Python" not in get_formatted_plan(leaks_df)


def test_empty_tables_have_no_leaks(spark):
    assert find_leaks(make_corpus(spark, []), make_benchmark(spark)).collect() == []
    assert (
        find_leaks(
            make_corpus(spark, EDGE_CASE_ROWS), make_benchmark(spark, [])
        ).collect()
        == []
    )

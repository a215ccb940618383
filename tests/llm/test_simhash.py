import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from cuadre.llm import queries, simhash
from cuadre.llm.components import connected_components
from cuadre.llm.corpus import read_table
from cuadre.operators.rows import create_local_df
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, collect_ids, generate_text
from tests.support.compare import collect_tuples
from tests.support.session import NO_BROADCAST_CONF, configured


def reference_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in shingle_starts
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def reference_duplicate_groups(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    fingerprints = dict(enumerate(reference_simhash(text) for _, text in rows))
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    roots = reference_connected_components(fingerprints, edges)
    return [(i, fingerprints[n], rows[roots[n]][0]) for n, (i, _) in enumerate(rows)]


def test_groups_match_all_pairs_comparison(spark):
    near_duplicates = [
        (n, f"{generate_text(1500, seed=n % 3)} {generate_text(n % 7, seed=n)}".upper())
        for n in range(30)
    ]
    rows = [*EDGE_CASE_ROWS, *near_duplicates, (40, "two words"), (41, "TWO\twords ")]
    results = collect_tuples(simhash.near_duplicate_groups(make_corpus(spark, rows)))
    unsigned = [(i, fingerprint % 2**64, root) for i, fingerprint, root in results]
    assert Counter(unsigned) == Counter(reference_duplicate_groups(rows))
    assert len({root for *_, root in results}) < len(
        {fingerprint for _, fingerprint, _ in results}
    )


@pytest.mark.parametrize(
    ("max_distance", "segment_bits"), [(2, 2), (1, 4), (3, 8), (0, 2)]
)
def test_grid_join_finds_exactly_the_pairs_within_hamming_distance(
    spark, max_distance, segment_bits
):
    rng = random.Random(1)
    fingerprints = {
        0,
        -1,
        -(2**63),
        2**63 - 1,
        *(rng.getrandbits(63) for _ in range(8)),
    }
    for _ in range(300):
        bit = rng.randrange(64)
        fingerprints.add(
            rng.choice(sorted(fingerprints)) ^ (1 << bit if bit < 63 else -(2**63))
        )
    rows = list(enumerate(sorted(fingerprints)))
    df = create_local_df(spark, rows, "node bigint, fingerprint bigint")
    assert set(
        collect_tuples(simhash.find_close_pairs(df, max_distance, segment_bits))
    ) == {
        (a, b)
        for (a, x), (b, y) in combinations(rows, 2)
        if ((x ^ y) % 2**64).bit_count() <= max_distance
    }


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    cycle_nodes = random.Random(2).sample(range(100, 160), 60)
    edges = [
        *zip(range(40), range(1, 41)),
        *zip(cycle_nodes, cycle_nodes[1:] + cycle_nodes[:1]),
        *((500, leaf) for leaf in range(400, 450)),
        (700, 700),
    ]
    with configured(spark, NO_BROADCAST_CONF):
        components_df = connected_components(
            create_local_df(spark, edges, "a bigint, b bigint")
        )
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(collect_tuples(components_df)) == sorted(
        (n, root) for n, root in roots.items() if n != root
    )


def test_deduplication_keeps_one_full_row_per_group(spark):
    docs_df = make_corpus(
        spark,
        [*EDGE_CASE_ROWS, *((n, generate_text(50, seed=1)) for n in range(5, 300))],
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_ids(deduplicated_df) == [5, 901, 904, 905, 906, 907, 908, 909, None]


def test_deduplication_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    a, b, c, d = (generate_text(1500, seed=n) for n in range(4))
    near_duplicate_b = next(
        text
        for text in (f"{b} {generate_text(3, seed=n)}" for n in range(100))
        if (reference_simhash(text) ^ reference_simhash(b)).bit_count() in (1, 2)
    )
    expected_rows = [
        (1, a),
        (0, near_duplicate_b),
        (1, c),
        (None, d),
        (None, generate_text(40, seed=4)),
    ]
    duplicate_rows = [(2, a), (1, b), (None, b), (3, c), (None, c), (None, d)]
    with configured(spark, NO_BROADCAST_CONF):
        deduplicated_df = simhash.drop_near_duplicates(
            make_corpus(spark, [*duplicate_rows, *expected_rows])
        )
        assert Counter(
            collect_tuples(deduplicated_df.select("doc_id", "text"))
        ) == Counter(expected_rows)


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(make_corpus(spark, [])).collect() == []


def test_query_formats_fingerprints_as_hex(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = collect_tuples(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (i, f"{fingerprint:016x}", root)
        for i, fingerprint, root in reference_duplicate_groups(rows)
    ]
    assert (
        sorted(collect_tuples(queries.near_duplicate_components(spark, data_dir)))
        == expected
    )

"""Check pointer jumping against a naive link-by-link traversal of every chain."""

import random
from collections import Counter

import pytest

from cuadre.operators import chains
from cuadre.operators.chains import BROKEN, CYCLE, OK, resolve_chains, sum_upstream
from cuadre.operators.rows import create_local_df
from tests.support.compare import bag
from tests.support.session import NO_BROADCAST_CONF, configured

UNKNOWN_ID = 10**6


def generate_links():
    """Generate chains and cycles of varying lengths, with attached trees and random node IDs."""
    rng = random.Random(3)
    ids = iter(rng.sample(range(-2000, 2000), 4000))
    links = {}

    def add_chain(length, end):
        nodes = [next(ids) for _ in range(length)]
        links.update(zip(nodes, [*nodes[1:], end]))
        return nodes

    add_chain(70, None)
    add_chain(9, UNKNOWN_ID)
    add_chain(1, UNKNOWN_ID)
    for length in (1, 2, 3, 4, 7, 8, 16, 37):
        cycle = add_chain(length, None)
        links[cycle[-1]] = cycle[0]
        add_chain(rng.randint(1, 20), rng.choice(cycle))
    for _ in range(150):
        add_chain(1, rng.choice(list(links)))
    return links


LINKS = generate_links()


def traverse_chain(node):
    """Follow links from `node` and return the visited nodes and the terminating value."""
    visited = []
    while node in LINKS and node not in visited:
        visited.append(node)
        node = LINKS[node]
    return visited, node


def expected_resolution(node):
    visited, stop = traverse_chain(node)
    if stop in visited:
        return CYCLE, min(visited[visited.index(stop) :]), None, None
    return OK if stop is None else BROKEN, visited[-1], len(visited) - 1, stop


@pytest.fixture(params=[{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffle"])
def links(spark, request):
    rows = [(node, link, node * node) for node, link in LINKS.items()]
    with configured(spark, request.param):
        yield create_local_df(spark, rows, "node bigint, link bigint, weight bigint")


def test_resolve_chains(links):
    resolved_df = resolve_chains(links).select(
        "node", "ending", "last", "steps", "unknown"
    )
    assert bag(resolved_df) == Counter(
        (node, *expected_resolution(node)) for node in LINKS
    )


def test_sum_upstream(links):
    expected_sums = dict.fromkeys(LINKS, 0)
    for node in LINKS:
        for reachable_node in traverse_chain(node)[0]:
            expected_sums[reachable_node] += node * node
    assert bag(sum_upstream(links, ["weight"])) == Counter(expected_sums.items())


def test_iteration_count_is_logarithmic_in_chain_depth(spark, monkeypatch):
    calls, original_stage = [], chains.stage
    monkeypatch.setattr(
        chains, "stage", lambda df: calls.append(1) or original_stage(df)
    )
    chain_df = spark.range(4000).selectExpr("id AS node", "nullif(id - 1, -1) AS link")
    assert resolve_chains(chain_df).filter("steps = node AND last = 0").count() == 4000
    assert len(calls) <= 12

"""Arbitrary-depth traversal of graphs in which each node has at most one outgoing link.

Both operators use pointer jumping: in each iteration, every active path is extended by the path of
the node it has reached, so the iteration count is logarithmic in the depth. State stays at one row
per node, resolved rows leave the loop, and each iteration is written to the checkpoint directory.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from cuadre.operators.rows import union_all
from cuadre.operators.skew import join_dimension
from cuadre.sources.sizing import broadcast_limit
from cuadre.sources.staging import IterationStager, stage

# Chain status: ends at a node with no link, ends at a dangling link, or enters a cycle.
OK, BROKEN, CYCLE = "ok", "broken", "cycle"

# Once the active rows fit in a broadcast, jumps need no shuffle, so each iteration runs several.
_BROADCAST_JUMPS = 7
_BYTES_PER_NODE = 64

# A path covers steps + 1 nodes, from its start node to `last`; `ahead` is the next node to visit.
_PATH_STATE_COLUMNS = ("last", "ahead", "lowest", "steps", "ending")


def resolve_chains(links: DataFrame) -> DataFrame:
    """Follow ``link`` from every unique ``node`` to the end of its chain.

    Returns the input columns plus:

    * ``ending``: ``OK``, ``BROKEN`` or ``CYCLE``;
    * ``last``: the last existing node, or for a cycle the minimum node on that cycle. Two nodes are
      connected if and only if they have the same ``last``;
    * ``steps``: the number of hops to ``last``, null for a cycle;
    * ``unknown``: the missing node that a broken chain references.
    """
    paths_df = links.withColumns(
        {
            "last": col("node"),
            "ahead": col("link"),
            "lowest": col("node"),
            "steps": lit(0).cast("bigint"),
            "ending": when(isnull("link"), OK),
        }
    )
    is_active = isnull("ending")
    resolved_dfs = []
    resolved_lookup_dfs = []
    lookup_stager = IterationStager()
    while active_count := paths_df.filter(is_active).count():
        active_df = paths_df.filter(is_active)
        lookup_df = union_all([*resolved_lookup_dfs, paths_df])
        if resolved_dfs and not _can_broadcast(paths_df, active_count):
            # Later jumps only reach nodes that an active path already points to, so prune the rest.
            lookup_df = lookup_stager.stage(
                lookup_df.join(
                    _get_next_nodes(active_df).toDF("node"), "node", "left_semi"
                )
            )
        resolved_dfs.append(paths_df.filter(~is_active))
        resolved_lookup_dfs = [lookup_df.filter(~is_active)]
        paths_df = stage(_extend_paths(active_df, active_count, lookup_df))

    return union_all([*resolved_dfs, paths_df]).select(
        *links.columns,
        "ending",
        "last",
        when(col("ending") != CYCLE, col("steps")).alias("steps"),
        when(col("ending") == BROKEN, col("ahead")).alias("unknown"),
    )


def _get_next_nodes(paths_df: DataFrame) -> DataFrame:
    return paths_df.select("ahead").distinct()


def _extend_paths(
    paths_df: DataFrame, count: int, reachable_df: DataFrame
) -> DataFrame:
    """Run one pointer-jumping iteration on ``count`` active paths, given all reachable paths."""
    lookup_df = reachable_df.select(
        col("node").alias("_at"), struct(*_PATH_STATE_COLUMNS).alias("then")
    )
    output_cols = [*paths_df.drop(*_PATH_STATE_COLUMNS).columns, *_merge_path_state()]
    if not _can_broadcast(paths_df, count):
        keyed_df = paths_df.withColumn("_at", col("ahead"))
        return join_dimension(keyed_df, lookup_df, "_at", "left").select(output_cols)

    # The lookup needs at most one row per active path, and later jumps reach no other rows.
    next_nodes_df = broadcast(paths_df.select(col("ahead").alias("_at")))
    lookup_df = broadcast(lookup_df.join(next_nodes_df, "_at", "left_semi"))
    join_condition = when(isnull("ending"), col("ahead")) == col("_at")
    for _ in range(_BROADCAST_JUMPS):
        paths_df = paths_df.join(lookup_df, join_condition, "left").select(output_cols)
    return paths_df


def _merge_path_state() -> list[Column]:
    """Merge a path's state with ``then``, the path starting at its next node (null if missing).

    If both have the same minimum node, that node was visited twice. The two paths then cover the
    whole cycle, and that node is the cycle's minimum.
    """
    next_path = col("then")
    is_cycle = next_path["ending"].isNull() & (next_path["lowest"] == col("lowest"))
    status = (
        when(next_path.isNull(), BROKEN)
        .when(is_cycle, CYCLE)
        .otherwise(next_path["ending"])
    )
    return [
        coalesce(when(is_cycle, col("lowest")), next_path["last"], "last").alias(
            "last"
        ),
        when(next_path.isNull(), col("ahead"))
        .otherwise(next_path["ahead"])
        .alias("ahead"),
        least("lowest", next_path["lowest"]).alias("lowest"),
        coalesce(col("steps") + next_path["steps"] + 1, "steps").alias("steps"),
        coalesce("ending", status).alias("ending"),
    ]


def sum_upstream(links: DataFrame, measures: Sequence[str]) -> DataFrame:
    """For every unique ``node``, sum ``measures`` over the node and all of its upstream nodes.

    Each node is counted once, even in a cycle. A cycle is cut at its minimum node, which makes that
    node the root of a tree; every node on the cycle then gets the root's sums.
    """
    # Only nodes with an incoming link can be on a cycle, and in a hierarchy most nodes have none.
    link_targets_df = links.select(col("link").alias("node")).distinct()
    candidates_df = stage(
        links.select("node", "link").join(link_targets_df, "node", "left_semi")
    )
    cyclic_df = resolve_chains(candidates_df).filter(col("ending") == CYCLE)
    roots_df = cyclic_df.filter(col("node") == col("last"))

    # Flag the root's former link target: summed up to the root, the flag reaches only cycle nodes.
    forest_df = (
        links.join(roots_df.select("node", lit(True).alias("_is_root")), "node", "left")
        .join(
            roots_df.select(col("link").alias("node"), lit(1).alias("_on_ring")),
            "node",
            "left",
        )
        .withColumn("link", when(isnull("_is_root"), col("link")))
        .select("node", "link", "_on_ring", *measures)
    )
    subtree_sums_df = _sum_subtrees(stage(forest_df), ["_on_ring", *measures])
    sums_df = stage(subtree_sums_df.join(links, "node", "left_semi"))

    on_cycle_df = sums_df.filter(isnotnull("_on_ring"))
    off_cycle_df = sums_df.filter(isnull("_on_ring"))
    cycle_nodes_df = cyclic_df.select("node", "last").join(
        on_cycle_df, "node", "left_semi"
    )
    cycle_sums_df = join_dimension(
        cycle_nodes_df, on_cycle_df.withColumnRenamed("node", "last"), "last"
    )
    return union_all(
        df.select("node", *measures) for df in (off_cycle_df, cycle_sums_df)
    )


def _sum_subtrees(forest_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute subtree sums in a forest. Targets of dangling links also get a row."""
    is_active, completed_dfs = isnotnull("link"), []
    while active_count := forest_df.filter(is_active).count():
        completed_dfs.append(forest_df.filter(~is_active))
        forest_df = stage(
            _propagate_to_ancestors(forest_df.filter(is_active), active_count, measures)
        )
    return (
        union_all([*completed_dfs, forest_df])
        .groupBy("node")
        .agg(*_sum_measures(measures))
    )


def _propagate_to_ancestors(
    nodes_df: DataFrame, count: int, measures: Sequence[str]
) -> DataFrame:
    """Run one pointer-jumping iteration on the ``count`` nodes that still have a link.

    On input, ``link`` is the ancestor n levels up and the measures cover the n levels from the node
    down. Each node adds its measures to the ancestors n, 2n, ... levels up, which multiplies n.
    """
    lookup_df = nodes_df.select(col("node").alias("link"), col("link").alias("_beyond"))
    use_broadcast = _can_broadcast(nodes_df, count)
    ancestor_cols = [
        f"_up_{jump}" for jump in range(_BROADCAST_JUMPS if use_broadcast else 1)
    ]
    for ancestor_col in ancestor_cols:
        if use_broadcast:
            nodes_df = nodes_df.join(broadcast(lookup_df), "link", "left")
        else:
            nodes_df = join_dimension(nodes_df, lookup_df, "link", "left")
        nodes_df = nodes_df.withColumnRenamed("link", ancestor_col).withColumnRenamed(
            "_beyond", "link"
        )

    target_nodes = posexplode(array("node", *ancestor_cols)).alias("_jumps", "node")
    own_link = F.max(when(col("_jumps") == 0, col("link")))
    return (
        nodes_df.select(target_nodes, "link", *measures)
        .filter(isnotnull("node"))
        .groupBy("node")
        .agg(own_link.alias("link"), *_sum_measures(measures))
    )


def _sum_measures(measures: Sequence[str]) -> list[Column]:
    return [F.sum(measure).alias(measure) for measure in measures]


def _can_broadcast(nodes_df: DataFrame, count: int) -> bool:
    return count * _BYTES_PER_NODE <= broadcast_limit(nodes_df.sparkSession)

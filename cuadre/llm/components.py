"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from cuadre.operators.skew import join_dimension
from cuadre.sources.staging import IterationStager


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node. A component's root is its smallest node.

    ``edges`` has two columns of node ids. The edge count never grows, and the number of iterations
    is logarithmic in component size. Each step's output replaces the previous one in the shared
    staging directory.
    """
    high = greatest(*edges.columns)
    low = least(*edges.columns)
    oriented_edges = edges.filter(high != low).select(
        high.alias("high"), low.alias("low")
    )
    stager = IterationStager()
    edges = stager.stage(oriented_edges.distinct())
    while not _has_converged(edges):
        edges = stager.stage(_small_star(stager.stage(_large_star(edges))))
    return edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("high").alias(join_key)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    joined = join_dimension(edges, _min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_dimension(edges, _min_neighbours(edges, "high"), "high")
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    ends = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = ends.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("links")
    )
    return nodes.filter("is_high = 1 AND links > 1").isEmpty()

"""Set intersections of whole rows, using null-safe equality and ignoring duplicates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bit_or, col, explode, isnotnull, lit, when

from cuadre.operators.rows import union_all
from cuadre.parameters import require

_MEMBER_OF = "_member_of"


def intersect_groups(
    tables: Mapping[str, DataFrame], groups: Mapping[str, Sequence[str]], label_col: str
) -> DataFrame:
    """Return the distinct rows common to all tables in each group, labelled with the group name.

    Columns match by position and take the first table's names, preceded by ``label_col``.
    ``DataFrame.intersect`` would scan and shuffle a table once per group, duplicates included. Here
    one aggregation tracks table membership in a bitmask and merges duplicates before the shuffle.
    """
    require(1 <= len(tables) < 64, "give from 1 to 63 tables")
    columns = next(iter(tables.values())).columns
    require(
        all(len(df.columns) == len(columns) for df in tables.values()),
        "the tables must have equally many columns",
    )
    require(
        bool(groups)
        and all(group and set(group) <= set(tables) for group in groups.values()),
        f"each intersection must name some of {sorted(tables)}",
    )
    table_bits = {name: 1 << position for position, name in enumerate(tables)}
    masks = {
        name: sum(table_bits[table] for table in set(group))
        for name, group in groups.items()
    }
    tagged_df = union_all(
        df.toDF(*columns).withColumn(_MEMBER_OF, lit(table_bits[name]))
        for name, df in tables.items()
    )
    matched_groups = [
        when(col(_MEMBER_OF).bitwiseAND(mask) == mask, name)
        for name, mask in masks.items()
    ]
    return (
        tagged_df.groupBy(*columns)
        .agg(bit_or(_MEMBER_OF).alias(_MEMBER_OF))
        .select(explode(array(*matched_groups)).alias(label_col), *columns)
        .filter(isnotnull(label_col))
    )

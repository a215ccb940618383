"""Helpers to union, update and select rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    date_from_unix_date,
    lit,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import StructType

from cuadre.functions.columns import ColumnOrName, as_column


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which embeds it in the plan and avoids a Python task."""
    schema = StructType.fromDDL(schema_ddl)
    column_values = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(column_values), schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def build_date_pruning_filter(date_col: ColumnOrName, dates_df: DataFrame) -> Column:
    """Build an IN filter on ``date_col`` from the few distinct dates in a single-column DataFrame.

    The dates (e.g. months) are collected and inlined, enabling partition and file pruning.
    """
    # Collect as epoch days: PySpark cannot round-trip a mistyped date such as the year 24.
    epoch_days = dates_df.toDF("day").agg(collect_set(unix_date("day"))).first()[0]
    return as_column(date_col).isin(
        [date_from_unix_date(lit(n)) for n in sorted(epoch_days)]
    )


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, object]
) -> DataFrame:
    """Assign literals or expressions to rows matching ``condition``, leaving the rest unchanged.

    As in SQL UPDATE, every assignment sees the original row and a null condition changes nothing.
    """
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in assignments.items()
        }
    )


def select_max_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    count_as: str | None = None,
) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key. Nulls sort lowest.

    The remaining columns break ties, so the result is independent of input order. This uses an
    aggregate instead of a window, so each task shuffles only one row per key.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    aggregates = [F.max(struct(*order, *other_cols)).alias("_greatest")]
    if count_as:
        aggregates.append(count("*").alias(count_as))
    output_cols = [name if name in keys else f"_greatest.{name}" for name in df.columns]
    return (
        df.groupBy(*keys)
        .agg(*aggregates)
        .select(*output_cols, *filter(None, [count_as]))
    )

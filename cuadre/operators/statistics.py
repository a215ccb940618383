"""Exact and approximate column statistics."""

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from cuadre.functions.columns import all_of
from cuadre.functions.money import total
from cuadre.operators.rows import create_local_df, union_all
from cuadre.parameters import require

# 2^14 HyperLogLog registers: a standard error of about 0.8% in at most 16 KB.
SKETCH_PRECISION = 14

# A smaller share would need more counters than a frequent-items sketch supports.
_MIN_SHARE = Decimal("0.0001")

# Sketches are merged in this many groups first, so no task merges one from every input file.
_MERGE_GROUPS = 512


def compute_exact_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and distinct counts, and min/max as strings, per table and column.

    Each table is unpivoted to one row per cell, with the column position and the value in a column
    of its own type. One count by value then covers all tables: each is scanned once, values compare
    in their original type, and frequent values are pre-aggregated before the shuffle.
    """
    dtypes = sorted({dtype for df in tables.values() for _, dtype in df.dtypes})
    value_cols = [f"slot_{index}" for index in range(len(dtypes))]

    def unpivot_table(df: DataFrame, offset: int) -> DataFrame:
        stack_args = []
        for position, (name, col_type) in enumerate(df.dtypes, offset):
            stack_args.append(str(position))
            stack_args.extend(
                f"`{name}`" if dtype == col_type else f"NULL::{dtype}"
                for dtype in dtypes
            )
        unpivoted_df = df.selectExpr(
            f"stack({len(df.columns)}, {', '.join(stack_args)})"
        )
        return unpivoted_df.toDF("position", *value_cols)

    is_null = all_of(map(isnull, value_cols))
    stats_df = (
        _union_table_profiles(tables, unpivot_table)
        .groupBy("position", *value_cols)
        .count()
        .groupBy("position")
        .agg(
            F.sum("count").alias("row_count"),
            total("count", where=is_null).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            coalesce(*[F.min(name).cast("string") for name in value_cols]).alias(
                "min_value"
            ),
            coalesce(*[F.max(name).cast("string") for name in value_cols]).alias(
                "max_value"
            ),
        )
    )
    return _resolve_column_names(tables, stats_df)


def compute_approx_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count per table and column.

    Each table is scanned once, and only sketches are shuffled.
    """

    def build_hll_sketch(name: str) -> Column:
        value_hash = when(isnotnull(name), xxhash64(name))
        return hll_sketch_agg(value_hash, SKETCH_PRECISION)

    def build_table_sketches(df: DataFrame, offset: int) -> DataFrame:
        column_stats = arrays_zip(
            lit(list(range(offset, offset + len(df.columns)))),
            array(*map(count, df.columns)),
            array(*map(build_hll_sketch, df.columns)),
        )
        sketches_df = pre_merge_sketches(
            df, count("*").alias("rows"), column_stats.alias("columns")
        )
        return sketches_df.select(
            "rows", inline("columns").alias("position", "filled", "sketch")
        )

    stats_df = (
        _union_table_profiles(tables, build_table_sketches)
        .groupBy("position")
        .agg(
            F.sum("rows").alias("row_count"),
            (F.sum("rows") - F.sum("filled")).alias("null_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )
    return _resolve_column_names(tables, stats_df)


def _union_table_profiles(
    tables: Mapping[str, DataFrame], profile_fn: Callable[[DataFrame, int], DataFrame]
) -> DataFrame:
    """Call ``profile_fn`` with each table and its global column offset, and union the results."""
    offsets = accumulate((len(df.columns) for df in tables.values()), initial=0)
    return union_all(map(profile_fn, tables.values(), offsets))


def _resolve_column_names(
    tables: Mapping[str, DataFrame], stats_df: DataFrame
) -> DataFrame:
    """Replace positions with table and column names. Columns of an empty table get counts of 0."""
    columns = [(table, name) for table, df in tables.items() for name in df.columns]
    names_df = create_local_df(
        stats_df.sparkSession,
        [(position, *column) for position, column in enumerate(columns)],
        "position int, table_name string, column_name string",
    )
    return names_df.join(stats_df, "position", "left").drop("position").fillna(0)


def find_heavy_hitters(df: DataFrame, column: str, share: Decimal) -> DataFrame:
    """Return every value with a relative frequency above ``share``, and none below half of it.

    A frequent-items sketch with k counters has an error of at most 3.5/k of the non-null row count,
    which is returned as ``column_rows``. The sketch is sized for an error of a tenth of ``share``.
    """
    require(_MIN_SHARE <= share <= 1, f"share must be from {_MIN_SHARE} to 1")
    num_counters = ceil(35 / share)
    max_results = ceil(2 / share)
    sketches_df = pre_merge_sketches(
        df.filter(isnotnull(column)),
        count("*").alias("column_rows"),
        call_function("approx_top_k_accumulate", col(column), lit(num_counters)).alias(
            "sketch"
        ),
    )
    # Group by a constant so that empty input yields no rows; a global agg would return one.
    merged_df = sketches_df.groupBy(lit(column)).agg(
        F.sum("column_rows").alias("column_rows"),
        call_function("approx_top_k_combine", col("sketch"), lit(num_counters)).alias(
            "sketch"
        ),
    )
    top_items = call_function("approx_top_k_estimate", col("sketch"), lit(max_results))
    return merged_df.select(
        inline(top_items).alias("key_value", "rows_estimate"), "column_rows"
    ).filter(col("rows_estimate") > col("column_rows") * (share * 3 / 4))


def pre_merge_sketches(
    df: DataFrame, *aggregates: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Run the first stage of a two-stage merge, so no task gets a sketch from every other task."""
    merge_group = spark_partition_id() % _MERGE_GROUPS
    return df.withColumn("_group", merge_group).groupBy(*by, "_group").agg(*aggregates)

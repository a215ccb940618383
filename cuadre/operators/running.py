"""Running totals per key, without moving all of a key's rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, spark_partition_id, struct

from cuadre.functions.columns import all_of, fill_null
from cuadre.functions.money import total
from cuadre.operators.layout import range_partition_and_sort
from cuadre.sources.staging import stage


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: dict[str, str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Add running totals per key in ``order``. ``totals`` maps output columns to input columns.

    Null amounts count as 0, null keys form their own group, and tied rows accumulate one at a time.
    Rows are evenly range-partitioned, so a hot key spans several partitions. Each computes a local
    running total and adds an offset from the preceding partitions. Only a partition's first key can
    have an offset, so the offsets are broadcast. Spark chooses ``num_partitions`` if it is not set.
    """
    sorted_df = range_partition_and_sort(df, [*keys, *order], num_partitions)
    partitioned_df = stage(sorted_df.withColumn("_range", spark_partition_id()))
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy("_range", *keys)
        .agg(*[total(amount_col).alias(name) for name, amount_col in totals.items()])
        .select(
            struct("_range", *keys).alias("_into"),
            struct(
                *[F.sum(name).over(preceding_window).alias(name) for name in totals]
            ).alias("_carry"),
        )
        .filter(all_of(isnotnull(f"_carry.{name}") for name in totals))
    )
    partition_window = Window.partitionBy("_range", *keys).orderBy(*order)
    cumulative_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {
        name: fill_null(f"_carry.{name}", 0)
        + fill_null(F.sum(amount_col).over(cumulative_window), 0)
        for name, amount_col in totals.items()
    }
    if num_partitions:
        partitioned_df = partitioned_df.repartition(num_partitions, "_range", *keys)
    joined_df = partitioned_df.join(
        broadcast(offsets_df), struct("_range", *keys) == col("_into"), "left"
    )
    return joined_df.withColumns(running_totals).drop("_range", "_into", "_carry")

"""Count overlapping date intervals without a self-join or exploding them into days."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    inline,
    isnotnull,
    lead,
    lit,
    struct,
)


def count_active_intervals(
    df: DataFrame, keys: Sequence[str], start: Column, end: Column
) -> DataFrame:
    """Return one row per key and ``day`` that is an interval's start or the day after its end.

    * ``started``: the number of intervals that start on that day;
    * ``running``: the number of intervals active on that day, including those just started;
    * ``days``: the number of days ``running`` applies for, null after the last event.

    Bounds are inclusive, a null end is open-ended, and an interval with start > end is ignored.
    Events are aggregated by day before the window, so each window partition holds at most one row
    per calendar day, regardless of how many intervals the key has.
    """
    events = array(
        struct(start.alias("day"), lit(1).alias("change")),
        struct(date_add(end, 1).alias("day"), lit(-1).alias("change")),
    )
    daily_changes_df = (
        df.filter(start <= coalesce(end, start))
        .select(*keys, inline(events))
        .filter(isnotnull("day"))
        .groupBy(*keys, "day")
        .agg(
            count_if(col("change") > 0).alias("started"),
            F.sum("change").alias("change"),
        )
    )
    day_window = Window.partitionBy(*keys).orderBy("day")
    cumulative_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily_changes_df.select(
        *keys,
        "day",
        "started",
        F.sum("change").over(cumulative_window).alias("running"),
        datediff(lead("day").over(day_window), "day").alias("days"),
    )

from datetime import date

from pyspark.sql.functions import col, dayofmonth

from cuadre.operators.intervals import count_active_intervals
from cuadre.operators.rows import create_local_df
from tests.support.compare import collect_tuples


def july_date(day):
    return day and date(2025, 7, day)


def test_count_active_intervals(spark):
    day_ranges = [(1, 3), (1, 3), (3, 3), (4, 5), (9, None), (20, 10), (None, 5)]
    rows = [("a", july_date(start), july_date(end)) for start, end in day_ranges]
    intervals_df = create_local_df(spark, rows, "k string, s date, e date")
    counts_df = count_active_intervals(intervals_df, ["k"], col("s"), col("e")).orderBy(
        "day"
    )
    assert collect_tuples(
        counts_df.select(dayofmonth("day"), "started", "running", "days")
    ) == [
        (1, 2, 2, 2),
        (3, 1, 3, 1),
        (4, 1, 1, 2),
        (6, 0, 0, 3),
        (9, 1, 1, None),
    ]

"""Date helpers for reporting periods, ages and validity intervals."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, lit, months_between, trunc

from cuadre.functions.columns import ColumnOrName, as_column


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month ``month_offset`` months after ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


@dataclass(frozen=True)
class Period:
    """A half-open date range ``[start, end)``."""

    start: date
    end: date

    @classmethod
    def year(cls, year: int) -> "Period":
        return cls(date(year, 1, 1), date(year + 1, 1, 1))

    @classmethod
    def month(cls, year: int, month: int) -> "Period":
        start = date(year, month, 1)
        return cls(start, month_start(start, 1))

    @classmethod
    def months_back(cls, day: date, months: int) -> "Period":
        """Return the single calendar month ``months`` months before ``day``."""
        return cls(month_start(day, -months), month_start(day, 1 - months))

    def contains(self, day: ColumnOrName) -> Column:
        """Build a range predicate that, unlike ``year(day)``, can be pushed down to Parquet."""
        day = as_column(day)
        return (day >= self.start) & (day < self.end)


def truncate_to_month(day: ColumnOrName) -> Column:
    return trunc(day, "month")


def month_index(day: ColumnOrName) -> Column:
    """Return the number of months since January of year 0. Consecutive months differ by one."""
    return F.year(day) * 12 + F.month(day) - 1


def month_from_index(index: ColumnOrName) -> Column:
    """Return the first day of the month with the given ``month_index``."""
    return add_months(lit(date(2000, 1, 1)), as_column(index) - 2000 * 12)


def whole_years(since: ColumnOrName, until: Column | date) -> Column:
    """Return age or tenure in completed years, truncated toward zero."""
    return (months_between(lit(until), since, roundOff=False) / 12).cast("int")


def is_open_after(end: ColumnOrName, day: date) -> Column:
    """Return true where the end date is null (open-ended) or later than ``day``."""
    end = as_column(end)
    return end.isNull() | (end > day)

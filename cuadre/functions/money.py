"""Exact arithmetic on peso amounts. Amounts are always integers or decimals, never floats."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide, when

from cuadre.functions.columns import ColumnOrName, as_column, fill_null

Percent = ColumnOrName | Decimal | int


def whole(amount: ColumnOrName) -> Column:
    """Round to the nearest integer, with ties away from zero."""
    return F.round(amount).cast("bigint")


def percent_of(amount: ColumnOrName, percent: Percent) -> Column:
    """Return ``percent`` percent of the amount, without rounding.

    Multiplies by 0.01 because Spark's decimal division can lose precision.
    """
    if isinstance(percent, (Decimal, int)):
        return as_column(amount) * (Decimal(percent) / 100)
    return as_column(amount) * as_column(percent) * Decimal("0.01")


def raised_by(amount: ColumnOrName, percent: Percent) -> Column:
    """Increase the amount by ``percent`` percent, rounding only the final result."""
    return whole(as_column(amount) + percent_of(amount, percent))


def precise_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide by an integer, keeping at least 19 decimal places. Division by zero returns null.

    ``avg`` and ``/`` return a float or low-scale decimal, so rounding them causes double rounding.
    """
    return try_divide(as_column(dividend).cast("decimal(21,2)"), divisor)


def rounded_mean(amount: ColumnOrName) -> Column:
    """Aggregate the non-null amounts to their exact mean, rounding only the final result."""
    return whole(precise_divide(F.sum(amount), count(amount)))


def total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum the amounts in rows matching ``where``, returning 0 if there are none."""
    return fill_null(
        F.sum(amount if where is None else when(where, as_column(amount))), 0
    )

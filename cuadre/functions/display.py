"""Chilean display formats: dot as thousands separator, decimal comma and Spanish month names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_format,
    dayofmonth,
    element_at,
    format_number,
    greatest,
    length,
    lit,
    lpad,
    month,
    regexp_replace,
    replace,
    translate,
)

from cuadre.functions.columns import ColumnOrName, as_column
from cuadre.functions.text import joined

# Spanish month names in calendar order.
MONTH_NAMES = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)

# Width, in characters, of right-aligned amounts and ids in printed reports.
COLUMN_WIDTH = 11


def format_thousands(number: ColumnOrName) -> Column:
    """Format an integer as ``1.234.567``."""
    return replace(format_number(number, 0), lit(","), lit("."))


def right_align(text: Column, width: int = COLUMN_WIDTH) -> Column:
    """Left-pad with spaces. Unlike ``lpad``, this does not truncate text longer than ``width``."""
    return lpad(text, greatest(length(text), lit(width)), " ")


def pesos(amount: ColumnOrName) -> Column:
    """Format an integer amount as ``$1.234`` or ``$-500``. Null becomes ``$``."""
    return concat_ws("", lit("$"), format_thousands(amount))


def format_pesos(amount: ColumnOrName) -> Column:
    """Format an integer amount as ``$1.234`` or ``-$500``. Nulls are preserved."""
    return replace(concat(lit("$"), format_thousands(amount)), lit("$-"), lit("-$"))


def aligned_pesos(amount: ColumnOrName) -> Column:
    return right_align(format_pesos(amount))


def decimal_comma(amount: ColumnOrName) -> Column:
    """Format with up to two decimals and no trailing zeros: 5.50 as ``5,5`` and 7 as ``7,``."""
    digits = as_column(amount).cast("decimal(38,2)").cast("string")
    return translate(regexp_replace(digits, "0+$", ""), ".", ",")


def plain_rut(number: ColumnOrName, check: ColumnOrName) -> Column:
    """Format a RUT (Chilean national id) as ``12345678-K``."""
    return joined(as_column(number).cast("string"), check, separator="-")


def grouped_rut(number: ColumnOrName, check: ColumnOrName) -> Column:
    """Format a RUT as ``12.345.678-K``."""
    return joined(format_thousands(number), check, separator="-")


def aligned_rut(number: ColumnOrName, check: ColumnOrName) -> Column:
    """Format a RUT with thousands separators, right-aligning the number."""
    return joined(right_align(format_thousands(number)), check, separator="-")


def day_first(day: ColumnOrName) -> Column:
    """Format a date as ``31-01-2024``."""
    return date_format(day, "dd-MM-yyyy")


def spanish_day(day: ColumnOrName) -> Column:
    """Format a date as ``03 de Febrero``, right-padded to fit the longest month name."""
    width = max(map(len, MONTH_NAMES))
    months = lit([name.ljust(width) for name in MONTH_NAMES])
    day_of_month = lpad(dayofmonth(day).cast("string"), 2, "0")
    return concat(day_of_month, lit(" de "), element_at(months, month(day)))

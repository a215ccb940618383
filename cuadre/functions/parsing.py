"""Parsers for manually entered values. Malformed input becomes null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, when

from cuadre.functions.columns import ColumnOrName, as_column

_AMOUNT_PATTERN = r"\A *-?[0-9]{1,12}(\.[0-9]+)? *\z"
# DDMMYYYY with year >= 1900. Other digit strings match the second branch, which captures nothing.
_DAY_FIRST_PATTERN = r"^(?:(\d\d)(\d\d)(19\d\d|[2-9]\d\d\d)|\d*)$"


def parse_pesos(text: ColumnOrName) -> Column:
    """Parse up to 12 digits with an optional minus sign and fraction, rounding to whole pesos."""
    text = as_column(text)
    return when(text.rlike(_AMOUNT_PATTERN), text).cast("decimal(13,0)").cast("bigint")


def parse_day_first(text: ColumnOrName) -> Column:
    """Parse a valid eight-digit DDMMYYYY date from 1900 onward, ignoring any separators.

    Reordering the digits and casting is several times faster than ``try_to_date``, which throws and
    catches an exception for every invalid value.
    """
    digits = regexp_replace(text, "[^0-9]+", "")
    return regexp_replace(digits, _DAY_FIRST_PATTERN, "$3-$2-$1").try_cast("date")

"""Generic helpers used by the other column functions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, lit, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def all_not_null(*names: str) -> Column:
    """Return true where all the named columns are non-null."""
    return all_of(isnotnull(name) for name in names)


def fill_null(value: ColumnOrName, default: object) -> Column:
    """Replace nulls with the literal ``default``."""
    return coalesce(value, lit(default))


def clamp(value: ColumnOrName, low: Column | float, high: Column | float) -> Column:
    """Clamp the value to the range ``[low, high]``. Null becomes ``low``."""
    return least(greatest(value, lit(low)), lit(high))


def decode(
    code: ColumnOrName, mapping: Mapping[object, object], default: object
) -> Column:
    """Look up a code in ``mapping``. Unknown codes and nulls map to ``default``."""
    code = as_column(code)
    branches = [when(code == key, value) for key, value in mapping.items()]
    return coalesce(*branches, lit(default))

"""Persistent view definitions: SQL templates over aliases, shared functions and the query date."""

import re
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col

from cuadre.functions.dates import whole_years
from cuadre.functions.display import grouped_rut, plain_rut
from cuadre.functions.text import joined, title_case

# The alias of each input table that a view may read.
ALIASES = {
    "asesoria": "engagements",
    "catalogo": "code_lists",
    "empresa": "companies",
    "persona": "people",
    "prestamo": "loans",
    "producto": "products",
    "trabajador": "staff",
}

_PLACEHOLDER_PATTERN = re.compile(r"\{(\w+)\}")


class SharedFunction(NamedTuple):
    """A column function exposed to views and SQL users under its Python name.

    Its SQL is generated from the function itself, so views and reports stay consistent.
    """

    rule: Callable[..., Column]
    parameters: str

    @property
    def name(self) -> str:
        return self.rule.__name__

    def body(self, spark: SparkSession) -> str:
        empty_df = spark.read.schema(self.parameters).parquet()
        result_df = empty_df.select(
            self.rule(*map(col, empty_df.columns)).alias("result")
        )
        return (
            result_df._jdf.queryExecution()
            .analyzed()
            .expressions()
            .head()
            .child()
            .sql()
        )


TITLE_CASE = SharedFunction(title_case, "text string")
JOINED = SharedFunction(joined, "given string, paternal string, maternal string")
PLAIN_RUT = SharedFunction(plain_rut, "number bigint, check_character string")
GROUPED_RUT = SharedFunction(grouped_rut, "number bigint, check_character string")
WHOLE_YEARS = SharedFunction(whole_years, "since date, until date")


class View(NamedTuple):
    """A report's SQL template, with placeholders like ``{staff}``, ``{title_case}`` or ``{today}``.

    ``{matched}`` expands to the ``match`` subquery, the report's largest join. It is defined
    separately so that it can run on bucketed tables.
    """

    name: str
    sql: str
    functions: Sequence[SharedFunction] = ()
    match: str = ""

    @property
    def whole_sql(self) -> str:
        return fill_placeholders(self.sql, {"matched": f"({self.match})"})

    @property
    def inputs(self) -> list[str]:
        placeholders = _PLACEHOLDER_PATTERN.findall(self.whole_sql)
        return [table for table, alias in ALIASES.items() if alias in placeholders]


def fill_placeholders(sql: str, values: Mapping[str, str]) -> str:
    """Substitute ``values`` into the SQL template, leaving unknown placeholders unchanged."""
    return _PLACEHOLDER_PATTERN.sub(lambda match: values.get(match[1], match[0]), sql)


def build_year_predicate(column: str, *, years_back: int) -> str:
    """Build a filter for the query year minus ``years_back``, as a date range to allow pushdown."""
    start, end = (
        f"make_date(year({{today}}) - {n}, 1, 1)" for n in (years_back, years_back - 1)
    )
    return f"{column} >= {start} AND {column} < {end}"

"""Helpers for comparing job results against DuckDB."""

import math
import re
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"varchar": "string", "integer": "int"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory database with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            f"{path}/*" if path.is_dir() else str(path)
        ).create_view(path.stem)
    return connection


def collect_tuples(result: DataFrame) -> list[tuple]:
    return [tuple(row) for row in result.collect()]


def bag(result: DataFrame) -> Counter:
    """Collect the rows as a multiset for order-independent comparison."""
    return Counter(collect_tuples(result))


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that schema and rows match the DuckDB query, including row order if it is sorted."""
    expected = connect_duckdb(data_dir).sql(sql)
    types = [str(column_type).lower() for column_type in expected.types]
    assert result.dtypes == [
        (n, _SPARK_TYPES.get(t, t)) for n, t in zip(expected.columns, types)
    ]

    actual_rows = _wrap_floats(result.collect())
    expected_rows = _wrap_floats(expected.fetchall())
    unexpected = Counter(actual_rows) - Counter(expected_rows)
    missing = Counter(expected_rows) - Counter(actual_rows)
    assert sorted(unexpected.items(), key=str) == sorted(missing.items(), key=str)
    if re.search(r"^ORDER BY", sql, re.MULTILINE):
        assert actual_rows == expected_rows


class _ApproxFloat(float):
    """Float compared with a relative tolerance of 1e-12, since summation order affects rounding."""

    def __eq__(self, other: object) -> bool:
        if not isinstance(other, float):
            return False
        return math.isclose(self, other, rel_tol=1e-12) or (
            math.isnan(self) and math.isnan(other)
        )

    def __hash__(self) -> int:
        return 0


def _wrap_floats(rows: Iterable[tuple]) -> list[tuple]:
    return [
        tuple(_ApproxFloat(x) if isinstance(x, float) else x for x in row)
        for row in rows
    ]

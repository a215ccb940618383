"""Helpers for writing small input tables without Spark."""

import re
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cuadre.sources.schemas import INPUT_SCHEMAS

Rows = Sequence[Mapping[str, object]]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
}


def get_arrow_schema(table: str) -> pa.Schema:
    columns = re.findall(r"(\w+) ([\w<>]+)(?:\((\d+),(\d+)\))?", INPUT_SCHEMAS[table])
    return pa.schema(
        (
            name,
            (
                pa.decimal128(int(precision), int(scale))
                if precision
                else _ARROW_TYPES[dtype]
            ),
        )
        for name, dtype, precision, scale in columns
    )


def write_parquet_file(path: Path, table: str, rows: Rows) -> None:
    """Write one Parquet file with the schema of ``table``, filling omitted columns with nulls."""
    schema = get_arrow_schema(table)
    if unknown_cols := {name for row in rows for name in row} - set(schema.names):
        raise KeyError(f"{table} has no columns {unknown_cols}")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(data_dir: Path, **tables: Rows) -> str:
    """Write all input tables to ``data_dir`` and return its path. Unspecified tables are empty."""
    for table in {*INPUT_SCHEMAS, *tables}:
        write_parquet_file(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)

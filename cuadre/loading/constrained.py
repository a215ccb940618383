"""Rebuild tables with constraints enforced, loading parent tables before child tables."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, isnull, lit, when

from cuadre.functions.money import total
from cuadre.operators.constraints import (
    REASON,
    Constraint,
    ForeignKey,
    InCodeList,
    Unique,
    apply_constraints,
)
from cuadre.operators.rows import union_all
from cuadre.sources.code_lists import CodeLookups
from cuadre.sources.versions import create_writer
from cuadre.sources.warehouse import Warehouse


class LoadedTable(NamedTuple):
    """A rebuilt table, its rejected rows, and the column used for its control total."""

    name: str
    rows: DataFrame
    refused: DataFrame
    control_column: str | None

    def parent_of(self, column: str, key: str) -> ForeignKey:
        """Build a foreign key from a child table's ``column`` to the loaded rows' ``key``."""
        return ForeignKey(f"unknown_{column}", column, self.rows.select(key))


def build_code_list_constraints(
    codes: CodeLookups, **code_list_by_column: str
) -> list[Constraint]:
    """Build constraints that validate each column against its code list."""
    return [
        InCodeList(f"unlisted_{column}", codes.lookup(list_name, column))
        for column, list_name in code_list_by_column.items()
    ]


def primary_key(df: DataFrame, key: str) -> Unique:
    """Build a constraint that keeps the first row per ``key``, ordered by all other columns."""
    return Unique(f"repeated_{key}", [key], prefer=df.drop(key).columns)


def load_table(
    warehouse: Warehouse,
    name: str,
    rows: DataFrame,
    constraints: Sequence[Constraint] = (),
    control_column: str | None = None,
) -> LoadedTable:
    """Overwrite ``name`` with the valid rows and ``<name>_refused`` with the rejected rows.

    A single write partitions the rows by outcome, so constraints are evaluated once without
    caching. Each table is then pointed at its partition directory, using the schema of ``rows``.
    Each table is swapped atomically, so both stay readable if the load is interrupted.
    """
    path = warehouse.versions(f"{name}_screened").next_path()
    outcome = when(isnull(REASON), "loaded").otherwise("refused")
    validated_df = apply_constraints(rows, constraints).withColumn("outcome", outcome)
    create_writer(validated_df).partitionBy("outcome").parquet(path)

    def replace_table(table_name: str, schema: str, partition_dir: str) -> DataFrame:
        table = warehouse.catalog_table(table_name)
        table.point_at(schema, f"{path}/{partition_dir}")
        return table.read()

    schema_ddl = rows.schema.toDDL()
    rejected_df = replace_table(
        f"{name}_refused", f"{schema_ddl}, {REASON} string", "outcome=refused"
    )
    loaded_df = replace_table(name, schema_ddl, "outcome=loaded")
    return LoadedTable(name, loaded_df, rejected_df, control_column)


def build_load_report(tables: Sequence[LoadedTable]) -> DataFrame:
    """Report each table's read, loaded and rejected counts and control total from stored data."""

    def summarise_table(table: LoadedTable) -> DataFrame:
        is_loaded = isnull(REASON)
        return table.rows.unionByName(table.refused, allowMissingColumns=True).agg(
            lit(table.name).alias("table_name"),
            count("*").alias("rows_read"),
            count_if(is_loaded).alias("rows_loaded"),
            count(REASON).alias("rows_refused"),
            total(table.control_column or lit(0), where=is_loaded).alias(
                "control_total"
            ),
        )

    return union_all(map(summarise_table, tables))

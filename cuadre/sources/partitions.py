"""Partitioned catalog tables whose updates rewrite only the affected partitions.

Changed partitions are written to a new directory and their locations are registered in the Spark
catalog. Other partitions stay in place. Each change is atomic, however many partitions it spans,
and the catalog prunes partitions before any directory is listed.
"""

import json
from collections.abc import Callable, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, equal_null, isnull, lit, raise_error, when
from pyspark.sql.types import StructType

from cuadre.sources.catalog import VersionedView, quote_sql_string
from cuadre.sources.folders import Folder
from cuadre.sources.versions import (
    FULL,
    PART,
    SWAP,
    VersionStore,
    create_uncommitted_writer,
)

# Spark's placeholder for a null value in partition directory names.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
# Lists the partition values that a SWAP version replaces, when they may differ from those it wrote.
_REPLACED_FILE = "_replaced.json"


class PartitionedTable:
    """A table partitioned by ``partition_col``, which must be a column in ``schema_ddl``.

    The table is exposed to SQL as ``name``. ``on_change`` is called after each commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_col: str,
        schema_ddl: str,
        sort_by: Sequence[str] = (),
        on_change: Callable[[str], None] = lambda path: None,
    ) -> None:
        self.spark = spark
        self.column = partition_col
        self.versions = VersionStore(spark, path)
        schema = StructType.fromDDL(schema_ddl).toNullable()
        self.schema = StructType(
            sorted(schema, key=lambda field: field.name != partition_col)
        )
        self._view = VersionedView(spark, path)
        self._sort_by = sort_by
        self._on_change = on_change
        self.name = self._view.name

    def exists(self) -> bool:
        return self.versions.latest() is not None

    def includes(self, change: str) -> bool:
        """Return whether the change with this label has already been committed."""
        return self.versions.include(change)

    def read(self) -> DataFrame:
        """Read the current table, partition column first. It is empty until the first commit."""
        if not self.exists():
            return self.spark.read.schema(self.schema).parquet()
        self._declare()
        return self.spark.table(self.name)

    def values(self) -> set[str | None]:
        """Return the partition values as strings, without reading any data files."""
        return {
            partition.value for partition in _list_current_partitions(self.versions)
        }

    def in_partitions_of(self, df: DataFrame) -> Column:
        """Build a predicate that prunes the table to the partitions present in ``df``."""
        return self._among(self._values_of(df))

    def publish(self, df: DataFrame, *, rebalance: bool = True) -> None:
        """Overwrite all partitions."""
        self.commit(self.draft(df, FULL, rebalance=rebalance))

    def append(
        self, df: DataFrame, *, change: str | None = None, rebalance: bool = True
    ) -> None:
        """Append ``df`` without rewriting existing data."""
        self.commit(self.draft(df, PART, change, rebalance))

    def replace_partitions(
        self, df: DataFrame, *, change: str | None = None, rebalance: bool = True
    ) -> None:
        """Overwrite only the partitions present in ``df``."""
        self.commit(self.draft(df, SWAP, change, rebalance))

    def update(
        self, condition: Column, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform`` to the partitions that contain a row matching ``condition``.

        ``transform`` must preserve every row and its partition value. Otherwise, use ``rewrite``.
        """
        current_df = self.read()
        affected_df = current_df.filter(
            self.in_partitions_of(current_df.filter(condition))
        )
        updated_df = transform(affected_df.withColumn("_home", col(self.column)))
        error = raise_error(f"an update must not change {self.column}")
        validated_col = when(equal_null(self.column, "_home"), col("_home")).otherwise(
            error
        )
        self.replace_partitions(updated_df.withColumn(self.column, validated_col))

    def rewrite(
        self,
        matched_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        *,
        change: str | None = None,
    ) -> None:
        """Rewrite the partitions in ``matched_df`` by applying ``transform`` to all their rows.

        ``transform`` may delete rows, insert rows or move them between partitions. A partition that
        only receives rows keeps its existing files, and one left empty is dropped. Readers never
        see a moved row duplicated or missing. Retrying a committed ``change`` label is a no-op.
        """
        if change and self.includes(change):
            return
        values = self._values_of(matched_df)
        version_path = self.draft(
            transform(self.read().filter(self._among(values))), SWAP, change
        )
        Folder(self.spark, version_path).write_text(_REPLACED_FILE, json.dumps(values))
        self.commit(version_path)

    def draft(
        self,
        df: DataFrame,
        kind: str = SWAP,
        change: str | None = None,
        rebalance: bool = True,
    ) -> str:
        """Write an uncommitted version and return its path. Pass it to ``commit`` to publish it.

        With ``rebalance``, small partitions get a single file and large ones are split across tasks.
        """
        if not self.exists():
            # The metastore may hold a stale entry for a table whose directory has been cleared.
            self._view.forget()
        df = df.to(self.schema)
        if rebalance:
            df = df.hint("rebalance", self.column)
        path = self.versions.next_path(kind=kind, changes=[change] if change else [])
        sorted_df = df.sortWithinPartitions(self.column, *self._sort_by)
        create_uncommitted_writer(sorted_df).partitionBy(self.column).parquet(path)
        return path

    def commit(self, version_path: str) -> None:
        self.versions.finish(version_path)
        self._declare()
        self._on_change(self.versions.path)

    def _values_of(self, df: DataFrame) -> list[str | None]:
        value_col = (
            col(self.column).cast(self.schema[self.column].dataType).cast("string")
        )
        return [row[0] for row in df.select(value_col).distinct().collect()]

    def _among(self, values: Sequence[str | None]) -> Column:
        literals = [
            lit(value).cast(self.schema[self.column].dataType) for value in values
        ]
        return col(self.column).isin(literals) | (
            isnull(self.column) & (None in values)
        )

    def _declare(self) -> None:
        """Sync the catalog to the latest commit. An interrupted job may have left it stale."""
        version = self.versions.latest().number
        if self._view.version() == version:
            return
        table = self._view.vacate(version)
        # The second partition column lets appends register multiple locations for the same value.
        self.spark.sql(
            f"CREATE TABLE {table} ({self.schema.toDDL()}, written string) USING parquet"
            f" PARTITIONED BY ({self.column}, written) LOCATION {quote_sql_string(self.versions.path)}"
        )
        if partitions := _list_current_partitions(self.versions):
            specs = " ".join(
                partition.declaration(self.versions.path) for partition in partitions
            )
            self.spark.sql(f"ALTER TABLE {table} ADD {specs}")
        self._view.switch(version, ", ".join(self.schema.names))


class _Partition(NamedTuple):
    """A folder such as ``due_month=2025-07-01``, and the version folder in which it lies."""

    folder: str
    written: str

    @property
    def value(self) -> str | None:
        raw_value = self.folder.partition("=")[2]
        return None if raw_value == _NULL_PARTITION_VALUE else unquote(raw_value)

    def location(self, root: str) -> str:
        return f"{root}/{self.written}/{self.folder}"

    def declaration(self, root: str) -> str:
        value = "NULL" if self.value is None else quote_sql_string(self.value)
        spec = f"{self.folder.partition('=')[0]} = {value}, written = '{self.written}'"
        return f"PARTITION ({spec}) LOCATION {quote_sql_string(self.location(root))}"


def list_partition_folders(versions: VersionStore) -> list[str]:
    """Return the current partition locations, or an empty list for an unpartitioned table."""
    return [
        partition.location(versions.path)
        for partition in _list_current_partitions(versions)
    ]


def _list_current_partitions(versions: VersionStore) -> list[_Partition]:
    """Return the catalog's partitions, reconciled with any commits not yet registered there."""
    spark, partitions = versions.spark, []
    view = VersionedView(spark, versions.path)
    if catalog_version := view.version():
        partition_rows = spark.sql(
            f"SHOW PARTITIONS {view.table(catalog_version)}"
        ).collect()
        specs = (row[0].split("/written=") for row in partition_rows)
        partitions = [
            _Partition(folder, unquote(version_dir)) for folder, version_dir in specs
        ]
    for version in reversed(versions.current(after=catalog_version)):
        names = Folder(spark, version.path).names()
        folders = {name for name in names if "=" in name}
        if _REPLACED_FILE in names:
            replaced = set(
                json.loads(Folder(spark, version.path).read_text(_REPLACED_FILE))
            )
            partitions = [p for p in partitions if p.value not in replaced]
        elif version.kind != PART:
            partitions = [
                p
                for p in partitions
                if version.kind == SWAP and p.folder not in folders
            ]
        version_dir = version.path.removeprefix(f"{versions.path}/")
        partitions += [_Partition(folder, version_dir) for folder in folders]
    return sorted(partitions)

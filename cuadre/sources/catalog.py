"""Catalog tables, aliases and views that expose stored data to SQL users."""

import hashlib
import re
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, raise_error
from pyspark.sql.types import StructType

from cuadre.sources.folders import Folder
from cuadre.sources.versions import (
    SUCCESS_MARKER_OPTION,
    VersionStore,
    create_uncommitted_writer,
    create_writer,
)

# Number of table versions retained in the catalog, for readers that started before an update.
RETAINED_VERSIONS = 8

# Concurrent jobs may register the same view name, and each must read back its own data.
_CATALOG_LOCK = threading.Lock()


def register_temp_view(name: str, rows: DataFrame) -> DataFrame:
    """Register ``rows`` as a temporary view and return a DataFrame that reads from it."""
    with _CATALOG_LOCK:
        rows.createOrReplaceTempView(name)
        return rows.sparkSession.table(name)


def quote_sql_string(text: str) -> str:
    """Quote ``text`` as a SQL string literal, for DDL clauses that do not accept parameters."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def get_database_name(folder: str) -> str:
    """Derive a database name from a folder path, so table names never collide across folders."""
    return f"cuadre_{hashlib.sha256(folder.encode()).hexdigest()[:16]}"


def create_database(spark: SparkSession, folder: str) -> str:
    name = get_database_name(folder)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {quote_sql_string(folder)}"
    )
    return name


class VersionedView:
    """A stable view over a table that takes several DDL statements, such as a partitioned one.

    Each version is staged in its own tables, then published atomically with one ``ALTER VIEW``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder, _, self._short_name = path.rpartition("/")
        self._database = get_database_name(self._folder)
        self.name = f"{self._database}.`{self._short_name}`"

    def version(self) -> int:
        """Return the version that the view points to, or 0 if none is registered."""
        if not self._spark.catalog.tableExists(self.name):
            return 0
        definition = self._spark.sql(f"SHOW CREATE TABLE {self.name}").collect()[0][0]
        return int(max(re.findall(r"FROM \w+\.`\w+_v(\d+)`", definition), default=0))

    def table(self, version: int, part: str = "rows") -> str:
        return f"{self._database}.`{self._short_name}_{part}_v{version}`"

    def vacate(self, version: int, part: str = "rows") -> str:
        """Return a version's table name after dropping any table left by an interrupted attempt."""
        create_database(self._spark, self._folder)
        self._spark.sql(f"DROP TABLE IF EXISTS {self.table(version, part)}")
        return self.table(version, part)

    def forget(self) -> None:
        self._spark.sql(f"DROP VIEW IF EXISTS {self.name}")

    def switch(
        self, version: int, columns: str = "*", parts: tuple[str, ...] = ("rows",)
    ) -> None:
        """Point the view at a version's tables and drop expired versions from the catalog."""
        query = " UNION ALL ".join(
            f"SELECT {columns} FROM {self.table(version, p)}" for p in parts
        )
        command = "ALTER" if self._spark.catalog.tableExists(self.name) else "CREATE"
        self._spark.sql(f"{command} VIEW {self.name} AS {query}")

        pattern = re.compile(rf"{re.escape(self._short_name)}_{parts[0]}_v(\d+)")
        tables = self._spark.sql(f"SHOW TABLES IN {self._database}").collect()
        versions = sorted(
            int(m[1]) for table in tables if (m := pattern.fullmatch(table.tableName))
        )
        for expired_version in versions[: versions.index(version) + 1][
            :-RETAINED_VERSIONS
        ]:
            for part in parts:
                self.vacate(expired_version, part)


class CatalogTable:
    """An external Parquet table in Spark's catalog that points at one numbered version folder.

    Dropping an external table only removes its metadata, so data from earlier runs stays on disk.
    """

    def __init__(self, spark: SparkSession, name: str, path: str) -> None:
        self.spark = spark
        self.name = name
        self.versions = VersionStore(spark, path)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def recreate(self, schema_ddl: str, *, location: str | None = None) -> None:
        """Drop and recreate the table, either empty or over the files at ``location``."""
        location = location or self.versions.next_path()
        Folder(self.spark, location).make()
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        self.spark.sql(
            f"CREATE TABLE {self.name} ({schema_ddl}) USING parquet"
            f" OPTIONS ('{SUCCESS_MARKER_OPTION}' 'true')"
            f" LOCATION {quote_sql_string(location)}"
        )

    def point_at(self, schema_ddl: str, location: str) -> None:
        """Point the table at ``location``. This is atomic unless the schema changes."""
        dtypes = [
            (f.name, f.dataType.simpleString()) for f in StructType.fromDDL(schema_ddl)
        ]
        if self.spark.catalog.tableExists(self.name) and self.read().dtypes == dtypes:
            Folder(self.spark, location).make()
            self._relocate(location)
        else:
            self.recreate(schema_ddl, location=location)

    def create_from(self, rows: DataFrame, **options: object) -> None:
        """Create the table from the schema and data of ``rows``, with any Parquet ``options``."""
        path = self.versions.next_path()
        create_writer(rows).options(**options).parquet(path)
        self.point_at(rows.schema.toNullable().toDDL(), path)

    def insert(self, rows: DataFrame, *, required: bool = False) -> None:
        """Append by column name. Columns missing from ``rows`` get their default value, or null.

        With ``required``, a null in any input column fails the write and nothing is appended.
        """
        if required:
            rows = rows.select(*[self._refuse_null(column) for column in rows.columns])
        self.spark.sql(
            f"INSERT INTO {self.name} BY NAME SELECT * FROM {{rows}}", rows=rows
        )

    def rebuild(
        self, schema_ddl: str, rows: DataFrame, *, required: bool = False
    ) -> DataFrame:
        """Recreate the table, load ``rows`` into it and read it back."""
        with self.replacement(schema_ddl) as staging_table:
            staging_table.insert(rows, required=required)
        return self.read()

    @contextmanager
    def replacement(self, schema_ddl: str) -> Iterator["CatalogTable"]:
        """Yield an empty staging table that replaces this one only if the block succeeds."""
        location = self.versions.next_path()
        staging_table = CatalogTable(
            self.spark, f"{self.name}_draft", self.versions.path
        )
        staging_table.recreate(schema_ddl, location=location)
        try:
            yield staging_table
            exists = self.spark.catalog.tableExists(self.name)
            if exists and self.read().schema == staging_table.read().schema:
                self._relocate(location)
            else:
                self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
                self.spark.sql(
                    f"ALTER TABLE {staging_table.name} RENAME TO {self.name}"
                )
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {staging_table.name}")

    def add_column(self, column_ddl: str) -> None:
        """Add a column to the schema without rewriting files. It is null for existing rows."""
        self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({column_ddl})")

    def publish(self, rows: DataFrame) -> None:
        """Overwrite the table by writing a new version and switching to it once it is complete."""
        self.commit(self.draft(rows))

    def draft(self, rows: DataFrame) -> str:
        """Stage a version that is invisible to readers until its path is passed to ``commit``."""
        path = self.versions.next_path()
        create_uncommitted_writer(rows.to(self.read().schema)).parquet(path)
        return path

    def commit(self, staged_path: str) -> None:
        self.versions.finish(staged_path)
        self._relocate(staged_path)

    def alias(self, name: str) -> None:
        """Alias the table with a temporary view that reflects later updates."""
        self.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT * FROM {self.name}"
        )

    def _relocate(self, location: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {quote_sql_string(location)}"
        )

    def _refuse_null(self, column: str) -> Column:
        null_error = raise_error(f"{self.name}.{column} must not be null")
        return coalesce(column, null_error).alias(column)

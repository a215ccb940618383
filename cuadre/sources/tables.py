"""Versioned Parquet tables with atomic writes."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cuadre.sources.folders import Folder
from cuadre.sources.partitions import list_partition_folders
from cuadre.sources.versions import (
    FULL,
    PART,
    TableVersion,
    VersionStore,
    create_writer,
)


def list_data_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the current data directories of the table at ``path``, partitioned or not."""
    versions = VersionStore(spark, Folder(spark, path).absolute_path())
    if not versions.latest():
        raise FileNotFoundError(f"nothing has been stored in {path}")

    def has_files(folder: str) -> bool:
        return any(name.endswith(".parquet") for name in Folder(spark, folder).names())

    return list_partition_folders(versions) or list(
        filter(has_files, versions.current_paths())
    )


class StoredTable:
    """A versioned table that supports overwrite and append."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema_ddl: str | None = None,
        on_change: Callable[[str], None] = lambda path: None,
    ) -> None:
        """If ``schema_ddl`` is given, the table reads as empty until the first write.

        ``on_change`` is called after each write.
        """
        self.spark = spark
        self.versions = VersionStore(spark, path)
        self._schema: StructType | str | None = schema_ddl
        self._on_change = on_change

    def exists(self) -> bool:
        return self.versions.latest() is not None

    def includes(self, change: str) -> bool:
        """Return whether the change with this label has already been committed."""
        return self.versions.include(change)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        versions = self.versions.current()
        if not versions and not self._schema:
            raise FileNotFoundError(f"nothing has been stored in {self.versions.path}")
        return self.read_versions(versions)

    def read_versions(self, versions: Sequence[TableVersion]) -> DataFrame:
        return self._read_folders(*[version.path for version in versions])

    def read_as(self, change: str) -> DataFrame:
        """Read the latest version labelled ``change``, even if it has since been superseded."""
        return self.read_versions(
            [v for v in self.versions.history() if change in v.changes][-1:]
        )

    def publish(self, df: DataFrame, *, changes: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table with ``df``, which may derive from it, and return the new version."""
        return self._read_folders(self._store(df, FULL, changes))

    def append(self, df: DataFrame, *, change: str) -> None:
        """Append ``df`` idempotently, skipping the write if ``change`` is already committed."""
        if not self.includes(change):
            self._store(df, PART, [change])

    def _store(self, df: DataFrame, kind: str, changes: Sequence[str]) -> str:
        path = self.versions.next_path(kind=kind, changes=changes)
        create_writer(df).parquet(path)
        self._schema = df.schema
        self._on_change(self.versions.path)
        return path

    def _read_folders(self, *paths: str) -> DataFrame:
        """Read with the declared or last written schema, if known, to avoid an inference job."""
        if self._schema:
            return self.spark.read.schema(self._schema).parquet(*paths)
        # Merge schemas rather than infer from one file: older files lack columns added later.
        return self.spark.read.parquet(*paths, mergeSchema=True)

"""The warehouse directory in which a job stores its tables."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import SparkSession

from cuadre.sources.buckets import BucketedTable
from cuadre.sources.catalog import CatalogTable, create_database
from cuadre.sources.folders import Folder, make_temp_path
from cuadre.sources.partitions import PartitionedTable
from cuadre.sources.tables import StoredTable
from cuadre.sources.versions import VersionStore
from cuadre.sources.views import ViewCatalog


class Warehouse:
    """Stores each table in a subdirectory of ``root``.

    ``root`` defaults to a new directory under the checkpoint directory.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (
            Folder(spark, root).absolute_path()
            if root
            else make_temp_path(spark, "tables")
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def schema(self, name: str) -> "Warehouse":
        """Return a nested warehouse with its own catalog database, for grouping related tables."""
        return Warehouse(self.spark, self.path(name))

    def versions(self, name: str) -> VersionStore:
        """Return a version store for output other than Parquet tables, such as exports or models."""
        return VersionStore(self.spark, self.path(name))

    def table(self, name: str, schema: str | None = None) -> StoredTable:
        return StoredTable(self.spark, self.path(name), schema, self.views.follow)

    def partitioned_table(
        self,
        name: str,
        partition_column: str,
        schema: str,
        *,
        sort_by: Sequence[str] = (),
    ) -> PartitionedTable:
        path = self.path(name)
        refresh_aliases = self.views.follow
        return PartitionedTable(
            self.spark, path, partition_column, schema, sort_by, refresh_aliases
        )

    def bucketed_table(
        self, name: str, bucket_key: str | Sequence[str]
    ) -> BucketedTable:
        return BucketedTable(self.spark, self.path(name), bucket_key)

    def catalog_table(self, name: str) -> CatalogTable:
        return CatalogTable(self.spark, f"{self.database}.{name}", self.path(name))

    @cached_property
    def views(self) -> ViewCatalog:
        return ViewCatalog(self.spark, self.path("views"))

    @cached_property
    def database(self) -> str:
        """The catalog database for this warehouse's tables."""
        return create_database(self.spark, self.root)

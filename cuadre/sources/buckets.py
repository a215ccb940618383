"""Catalog tables bucketed by join key for shuffle-free joins.

Two tables with the same bucket count are joined bucket by bucket without a shuffle. A bucket
cannot be split, so hot keys that would skew one are stored in a side table instead. There, their
rows are salted across many files, and the few matching dimension rows are broadcast to them.

The layout is maintained incrementally: each appended batch is bucketed separately and added as a
new catalog partition. The table is rebuilt once it outgrows its bucket count.
"""

import json
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    spark_partition_id,
    to_json,
    xxhash64,
)

from cuadre.execution import run_concurrently
from cuadre.functions.columns import all_of, all_not_null, fill_null
from cuadre.operators.rows import union_all
from cuadre.sources.catalog import VersionedView, quote_sql_string
from cuadre.sources.folders import Folder
from cuadre.sources.sizing import estimated_bytes
from cuadre.sources.versions import FULL, PART, TableVersion, VersionStore

BUCKET_BYTES = 256 << 20
# One task sorts and groups a whole bucket, and a 4-byte row on disk can take hundreds in memory.
BUCKET_ROWS = 500_000
MIN_BUCKETS, MAX_BUCKETS = 8, 65_536
# Each appended batch adds a file to every bucket, so compact the table after this many.
MAX_DELIVERIES = 100
# Broadcast limit for the dimension rows that match hot keys (a few tens of megabytes).
MAX_BROADCAST_ROWS = 200_000

_LAYOUT_FILE = "_layout.json"
# Partition column that identifies each batch.
_WRITTEN = "_written"


def estimate_bucket_count(*tables: DataFrame) -> int:
    """Estimate a shared bucket count for joined tables from their byte sizes and row counts."""
    max_rows = max(
        run_concurrently(tables[0].sparkSession, [table.count for table in tables])
    )
    buckets = ceil(
        max(max_rows / BUCKET_ROWS, max(map(estimated_bytes, tables)) / BUCKET_BYTES)
    )
    return min(max(buckets, MIN_BUCKETS), MAX_BUCKETS)


class BucketLayout(NamedTuple):
    """The physical layout of a table. If ``hot_keys`` is None, there is no side table."""

    columns: str
    buckets: int
    sort_by: Sequence[str]
    options: dict[str, object]
    hot_keys: list[str] | None

    @property
    def parts(self) -> tuple[str, ...]:
        return ("rows",) if self.hot_keys is None else ("rows", "hot")


class BucketedTable:
    """A table bucketed by a join ``key`` of one or more columns.

    The view ``name`` exposes all its rows to SQL. Layout metadata is stored alongside the data
    files, so an application without a metastore can re-register the table.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str | Sequence[str]
    ) -> None:
        self.spark = spark
        self.keys = [key] if isinstance(key, str) else list(key)
        self._versions = VersionStore(spark, path)
        self._view = VersionedView(spark, path)
        self.name = self._view.name

    def exists(self) -> bool:
        return self._versions.latest() is not None

    def includes(self, change: str) -> bool:
        """Return whether the change with this label has already been applied."""
        return self._versions.include(change)

    def layout(self) -> BucketLayout:
        return BucketLayout(
            **json.loads(
                Folder(self.spark, self._latest().path).read_text(_LAYOUT_FILE)
            )
        )

    def publish(
        self,
        rows: DataFrame,
        buckets: int,
        *,
        sort_by: Sequence[str] = (),
        **options: object,
    ) -> None:
        """Write a table with few rows per key, such as a dimension, without a side table."""
        self._store(
            rows,
            BucketLayout(_columns(rows), buckets, sort_by or self.keys, options, None),
        )

    def publish_skewed(
        self,
        rows: DataFrame,
        buckets: int,
        *,
        sort_by: Sequence[str] = (),
        **options: object,
    ) -> None:
        """Write a fact table, routing null keys and hot keys to the side table.

        A key is hot if it would fill over half a bucket, so there are fewer than ``2 * buckets``
        of them. Files are sorted by ``sort_by`` (by default the key) and written with the Parquet
        ``options``.
        """
        self._lay_out(
            rows,
            BucketLayout(_columns(rows), buckets, sort_by or self.keys, options, []),
        )

    def mirror(self, rows: DataFrame, buckets: int, *, revision: str) -> None:
        """Like ``publish_skewed``, but a no-op if ``revision`` is stored with this bucket count."""
        latest = self._versions.latest()
        if (
            not latest
            or revision not in latest.changes
            or self.layout().buckets != buckets
        ):
            self._lay_out(
                rows,
                BucketLayout(_columns(rows), buckets, self.keys, {}, []),
                [revision],
            )

    def append(self, rows: DataFrame, *, change: str) -> None:
        """Append ``rows`` by column name, using the label ``change`` as an idempotency key.

        The append is atomic. Existing files are untouched unless the batch creates a new hot key,
        in which case the table is rewritten with that key in the side table.
        """
        if self.includes(change):
            return
        existing, layout = self.read(), self.layout()
        rows = rows.to(existing.schema)
        if self._overfills(existing, rows, layout):
            self._lay_out(existing.union(rows), layout, [change])
        else:
            self._store(rows, layout, PART, [change])

    def rebuild(self, buckets: int) -> None:
        """Compact the table to one file per bucket and recompute the hot keys."""
        self._lay_out(self.read(), self.layout()._replace(buckets=buckets))

    def deliveries(self) -> int:
        """Return the number of batches appended since the last full write."""
        return len(self._versions.current()) - 1

    def buckets_needed(self) -> int:
        """Estimate the bucket count for the current bucketed files without reading any columns."""
        paths = [f"{path}/rows" for path in self._versions.current_paths()]
        return estimate_bucket_count(
            self.spark.read.schema(self.layout().columns).parquet(*paths)
        )

    def read(self) -> DataFrame:
        self._declare()
        return self.spark.table(self.name)

    def tables(self) -> list[str]:
        """Return the catalog names of the bucketed table and the side table, if any."""
        version = self._declare()
        return [self._view.table(version, part) for part in self.layout().parts]

    def join(self, dimension: "BucketedTable", how: str = "inner") -> DataFrame:
        """Join this fact table to ``dimension`` by key, with the same result as a regular join."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"a {how} join would repeat the unmatched rows of the dimension"
            )

        def join_on_keys(facts: DataFrame, dim: DataFrame) -> DataFrame:
            key_pairs = zip(self.keys, dimension.keys, strict=True)
            return facts.join(
                dim, [facts[left] == dim[right] for left, right in key_pairs], how
            )

        return self.match(dimension, join_on_keys)

    def match(
        self,
        dimension: "BucketedTable",
        join_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> DataFrame:
        """Join the bucketed and side tables to ``dimension`` by key, and union the results.

        Each key is in only one of the two, so ``join_fn`` may filter or aggregate by key first.
        """
        bucketed, *side_tables = self._parts()
        dim = dimension.read()
        result = join_fn(bucketed, dim.hint("merge"))
        for hot_rows in side_tables:
            hot_dim = dim.filter(_among(dim, dimension.keys, self.layout().hot_keys))
            # Above the limit, use a sort-merge join and let AQE split the skewed partitions.
            strategy = "broadcast" if hot_dim.count() <= MAX_BROADCAST_ROWS else "merge"
            result = result.union(join_fn(hot_rows, hot_dim.hint(strategy)))
        return result

    def divided(self, hot_keys: Iterable[str]) -> tuple[DataFrame, DataFrame]:
        """Split into bucketed rows and rows with null or hot keys, including ``hot_keys``."""
        bucketed, *side_tables = self._parts()
        is_hot = _among(
            bucketed, self.keys, set(hot_keys) - set(self.layout().hot_keys or ())
        )
        if not side_tables:
            is_hot |= ~all_not_null(*self.keys)
        return bucketed.filter(~fill_null(is_hot, False)), union_all(
            [bucketed.filter(is_hot), *side_tables]
        )

    def _parts(self) -> list[DataFrame]:
        return [self.spark.table(name).drop(_WRITTEN) for name in self.tables()]

    def _lay_out(
        self, rows: DataFrame, layout: BucketLayout, changes: Sequence[str] = ()
    ) -> None:
        """Overwrite the table, recomputing the hot keys from ``rows`` if it has a side table."""
        if layout.hot_keys is not None:
            layout = layout._replace(
                hot_keys=self._crowded(rows, rows.count(), layout.buckets)
            )
        self._store(rows, layout, FULL, changes)

    def _crowded(self, rows: DataFrame, total_rows: int, buckets: int) -> list[str]:
        """Return the serialised keys that exceed half a bucket in a table of ``total_rows``."""
        counts = rows.groupBy(self.keys).agg(count("*").alias("_rows"))
        is_hot = all_not_null(*self.keys) & (col("_rows") > total_rows / (2 * buckets))
        return [
            row[0]
            for row in counts.filter(is_hot).select(_serialise_key(self.keys)).collect()
        ]

    def _overfills(
        self, existing: DataFrame, rows: DataFrame, layout: BucketLayout
    ) -> bool:
        """Return whether appending ``rows`` creates a new hot key.

        A key's share of the combined data lies between its shares of the existing table and of the
        batch. So only keys that are hot in the batch are counted in the table, scanning just their
        buckets.
        """
        if layout.hot_keys is None:
            return False
        batch_size = rows.count()
        candidates = sorted(
            set(self._crowded(rows, batch_size, layout.buckets)) - {*layout.hot_keys}
        )
        if not candidates:
            return False
        candidate_rows = existing.union(rows).filter(
            _among(rows, self.keys, candidates)
        )
        return bool(
            self._crowded(candidate_rows, existing.count() + batch_size, layout.buckets)
        )

    def _store(
        self,
        rows: DataFrame,
        layout: BucketLayout,
        kind: str = FULL,
        changes: Sequence[str] = (),
    ) -> None:
        if not self.exists():
            # The metastore may have a stale entry for a table whose files have been deleted.
            self._view.forget()
        path = self._versions.next_path(kind=kind, changes=changes)
        _, buckets, sort_by, options, hot_keys = layout

        def write_buckets(regular_rows: DataFrame) -> None:
            # Bucketed writes require a table. This one is external, so dropping it keeps the files.
            staging_table = self._view.vacate(VersionStore.number_of(path), "draft")
            # Repartitioning and bucketing use the same hash, so each task writes exactly one file.
            writer = regular_rows.repartition(buckets, *self.keys).write.options(
                **options
            )
            bucketed_writer = writer.bucketBy(buckets, *self.keys).sortBy(*sort_by)
            bucketed_writer.saveAsTable(staging_table, "parquet", path=f"{path}/rows")
            self.spark.sql(f"DROP TABLE {staging_table}")

        def write_side_table(hot_rows: DataFrame) -> None:
            # The salt splits even identical rows and, unlike rand(), is stable across retries.
            salted = hot_rows.withColumn("_salt", xxhash64("*", spark_partition_id()))
            balanced = (
                salted.repartition(buckets, "_salt")
                .drop("_salt")
                .sortWithinPartitions(*sort_by)
            )
            balanced.write.options(**options).parquet(f"{path}/hot")

        writes = [partial(write_buckets, rows)]
        if hot_keys is not None:
            is_hot = ~all_not_null(*self.keys) | _among(rows, self.keys, hot_keys)
            writes = [
                partial(write_buckets, rows.filter(~is_hot)),
                partial(write_side_table, rows[is_hot]),
            ]
        run_concurrently(self.spark, writes)
        Folder(self.spark, path).write_text(_LAYOUT_FILE, json.dumps(layout._asdict()))
        self._versions.finish(path)
        self._declare()

    def _declare(self) -> int:
        """Sync the catalog with the latest committed version and return its number."""
        version = self._latest().number
        if self._view.version() == version:
            return version
        layout = self.layout()
        current_versions = self._versions.current()
        key_sql, sort_sql = (
            ", ".join(f"`{c}`" for c in names) for names in (self.keys, layout.sort_by)
        )
        bucket_clause = f"CLUSTERED BY ({key_sql}) SORTED BY ({sort_sql}) INTO {layout.buckets} BUCKETS"
        for part, clause in zip(layout.parts, (bucket_clause, "")):
            table = self._view.vacate(version, part)
            self.spark.sql(
                f"CREATE TABLE {table} ({layout.columns}, {_WRITTEN} int) USING parquet"
                f" PARTITIONED BY ({_WRITTEN}) {clause} LOCATION {quote_sql_string(self._versions.path)}"
            )
            partition_specs = " ".join(
                f"PARTITION ({_WRITTEN} = {number}) LOCATION {quote_sql_string(f'{path}/{part}')}"
                for path, number, *_ in current_versions
            )
            self.spark.sql(f"ALTER TABLE {table} ADD {partition_specs}")
        self._view.switch(version, f"* EXCEPT ({_WRITTEN})", layout.parts)
        return version

    def _latest(self) -> TableVersion:
        if latest := self._versions.latest():
            return latest
        raise FileNotFoundError(f"nothing has been stored in {self._versions.path}")


def apply_on_buckets(
    job: Callable[..., DataFrame], *tables: BucketedTable
) -> DataFrame:
    """Apply ``job`` to all rows of ``tables``. The job must process each key independently.

    It runs once on the bucketed rows, where grouping by the key or a superset of it needs no
    shuffle, and once on the rows whose key is null or hot in any of the tables. Those rows are
    shuffled as usual, so the job should aggregate them before joining.
    """
    hot_keys = {key for table in tables for key in table.layout().hot_keys or ()}
    bucketed_parts, hot_parts = zip(*[table.divided(hot_keys) for table in tables])
    return job(*bucketed_parts).union(job(*hot_parts))


def rebucket_if_needed(*tables: BucketedTable) -> None:
    """Rebuild any of these co-bucketed tables that have too few buckets or too many batches.

    The bucket count only changes when it at least doubles, so growth rewrites at most twice the
    final table size in total. If interrupted between two tables, joins stay correct but need a
    shuffle, and the next call rebuilds the remaining table.
    """
    buckets = max(table.layout().buckets for table in tables)
    if (
        required_buckets := max(table.buckets_needed() for table in tables)
    ) >= 2 * buckets:
        buckets = required_buckets
    for table in tables:
        if table.layout().buckets != buckets or table.deliveries() > MAX_DELIVERIES:
            table.rebuild(buckets)


def _columns(rows: DataFrame) -> str:
    return rows.schema.toNullable().toDDL()


def _serialise_key(keys: Sequence[str]) -> Column:
    """Serialise a key for the layout metadata: a string, or a JSON array for a composite key."""
    parts = [col(key).cast("string") for key in keys]
    return parts[0] if len(parts) == 1 else to_json(array(*parts))


def _among(
    rows: DataFrame, keys: Sequence[str], serialised_keys: Iterable[str]
) -> Column:
    """Build a filter for keys in ``serialised_keys``. Per-column predicates are pushed down."""

    def build_in_predicate(key: str, values: Iterable[str]) -> Column:
        data_type = rows.schema[key].dataType
        return col(key).isin(
            [lit(value).try_cast(data_type) for value in sorted(set(values))]
        )

    if len(keys) == 1:
        return build_in_predicate(keys[0], serialised_keys)
    json_keys = sorted(serialised_keys)
    parsed_keys = list(map(json.loads, json_keys))
    predicates = [
        build_in_predicate(key, (k[i] for k in parsed_keys))
        for i, key in enumerate(keys)
    ]
    return all_of([*predicates, _serialise_key(keys).isin(json_keys)])

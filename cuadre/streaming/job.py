"""Base classes for streaming jobs that read a file source and write micro-batches exactly once."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cuadre.execution import cached
from cuadre.session import sql_defaults
from cuadre.sources.folders import Folder
from cuadre.sources.inputs import Inputs
from cuadre.sources.schemas import INPUT_SCHEMAS
from cuadre.sources.versions import format_batch_label
from cuadre.sources.warehouse import Warehouse

_FILE_SOURCE_OPTIONS = {
    # By default Spark skips files a week older than the newest, but late files must be processed.
    "maxFileAge": "36500d",
    # Split a large backlog into several micro-batches, each committed as it completes.
    "maxFilesPerTrigger": 2000,
    "recursiveFileLookup": True,
}

# State grows unbounded without a watermark, so keep it on disk and use changelog checkpointing.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Number of salt buckets that a row's duplicates are spread over before the final deduplication.
_DEDUP_SALT_BUCKETS = 256


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each row in the micro-batch in which it first arrives.

    A single ``dropDuplicates`` would shuffle every duplicate of a row to the same task, so a salted
    pass runs first to reduce skew.
    """
    salted_df = stream_df.withColumn(
        "_group", spark_partition_id() % _DEDUP_SALT_BUCKETS
    )
    return salted_df.dropDuplicates().drop("_group").dropDuplicates()


class StreamJob(ABC):
    """Transforms incoming rows of the ``source`` table into changes and writes them.

    The checkpoint is stored in the warehouse alongside the tables, and lets Spark replay an
    interrupted micro-batch with the same rows and batch ID. No job sets a watermark, so late data
    is never dropped.
    """

    name: ClassVar[str]
    source: ClassVar[str]

    def __init__(self, inputs: Inputs, warehouse: Warehouse) -> None:
        """``inputs`` supplies the static tables, such as staff."""
        self.inputs = inputs
        self.warehouse = warehouse

    @abstractmethod
    def changes(self, source_df: DataFrame) -> DataFrame:
        """Transform the source stream into a stream of new or updated rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def start(self, input_dir: str, *, every: str | None = None) -> StreamingQuery:
        """Start the query, with ``every`` as the trigger interval (for example ``5 minutes``).

        Without an interval, process only the files that are currently available.
        """
        reader = self.warehouse.spark.readStream.schema(INPUT_SCHEMAS[self.source])
        source_df = reader.options(**_FILE_SOURCE_OPTIONS).parquet(input_dir)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self._writer(self.changes(source_df))
            .option(
                "checkpointLocation", self.warehouse.path(f"checkpoints/{self.name}")
            )
            .trigger(**trigger)
        )
        with sql_defaults(self.warehouse.spark, _ROCKSDB_STATE_CONF):
            return writer.start()

    def catch_up(self, input_dir: str) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start(input_dir).awaitTermination()

    @abstractmethod
    def _writer(self, changes_df: DataFrame) -> DataStreamWriter: ...


class AppendStreamJob(StreamJob):
    """Append-only job. Spark's Parquet sink commits each micro-batch atomically, exactly once."""

    columns: ClassVar[str]
    partition_by: ClassVar[tuple[str, ...]] = ()

    def stored(self) -> DataFrame:
        spark = self.warehouse.spark
        path = self.warehouse.path(self.name)
        reader = spark.read.schema(self.columns)
        return reader.parquet(path) if Folder(spark, path).names() else reader.parquet()

    def _writer(self, changes_df: DataFrame) -> DataStreamWriter:
        sink = changes_df.writeStream.format("parquet").option(
            "path", self.warehouse.path(self.name)
        )
        return sink.partitionBy(*self.partition_by)


class UpdateStreamJob(StreamJob):
    """Job that updates stored rows. Writes are labelled by micro-batch to make them idempotent."""

    @abstractmethod
    def store(self, changes_df: DataFrame, batch_label: str) -> None:
        """Apply one micro-batch of changes. Must be idempotent for a given batch."""

    def _writer(self, changes_df: DataFrame) -> DataStreamWriter:
        return changes_df.writeStream.outputMode("update").foreachBatch(
            self._store_batch
        )

    def _store_batch(self, changes_df: DataFrame, batch_id: int) -> None:
        with cached(changes_df):
            # Streaming state commits only when the batch is fully materialized, which would not
            # happen if store() skipped a batch it had already applied.
            changes_df.count()
            self.store(changes_df, format_batch_label(batch_id))

"""Load the weekly batches of engagement lines in order, each exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set

from cuadre.loading.lines import LineStore, build_completeness_check, parse_lines
from cuadre.operators.constraints import apply_constraints
from cuadre.sources.folders import Folder
from cuadre.sources.inputs import Inputs
from cuadre.sources.staging import stage
from cuadre.sources.warehouse import Warehouse


class BatchLoader:
    """Writes each batch to the typed and quarantine tables, then marks it as complete.

    If the job crashes between those steps, the next run retries the batch. The writes are
    idempotent: each table skips a batch that it already contains.
    """

    def __init__(self, lines: DataFrame, warehouse: Warehouse) -> None:
        self._lines = lines
        self._store = LineStore(warehouse, "delivered_lines")
        self._journal = Folder(warehouse.spark, warehouse.path("finished_deliveries"))

    def pending(self) -> list[int]:
        """Return the IDs of batches not yet marked as complete, in ascending order."""
        batch_ids = self._lines.agg(collect_set("lote")).first()[0]
        completed = set(self._journal.names())
        return [
            batch_id
            for batch_id in sorted(batch_ids)
            if _batch_label(batch_id) not in completed
        ]

    def run(self, *, halt_on: int | None = None) -> None:
        """Load pending batches, stopping once ``halt_on`` is written but not marked as complete."""
        pending_ids = [
            batch_id
            for batch_id in self.pending()
            if halt_on is None or batch_id <= halt_on
        ]
        # Parse and partition the lines in a single pass, regardless of the number of batches.
        parsed_df = parse_lines(self._lines.filter(col("lote").isin(pending_ids)))
        staged_df = stage(
            apply_constraints(parsed_df, [build_completeness_check()]),
            partition_by="lote",
        )
        for batch_id in pending_ids:
            self._store.append(
                staged_df.filter(col("lote") == batch_id), _batch_label(batch_id)
            )
            if batch_id == halt_on:
                return
            self._journal.mark(_batch_label(batch_id))

    def totals(self) -> DataFrame:
        """Return loaded and quarantined line counts and total loaded fees per stored batch."""
        return self._store.totals(col("lote")).toDF(
            "lote", "loaded", "quarantined", "fee_total"
        )


def _batch_label(batch_id: int) -> str:
    return f"delivery-{batch_id}"


def load_deliveries(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the batches that earlier runs have not completed, and return totals for all batches."""
    loader = BatchLoader(
        Inputs(spark, data_dir).engagement_lines, Warehouse(spark, output_dir)
    )
    loader.run()
    return loader.totals()


def resume_batch_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Simulate a crash between writing the middle batch and marking it complete, then resume."""
    warehouse = Warehouse(spark, output_dir)
    loader = BatchLoader(Inputs(spark, data_dir).engagement_lines, warehouse)
    pending_ids = loader.pending()
    if pending_ids:
        loader.run(halt_on=pending_ids[(len(pending_ids) - 1) // 2])
    return load_deliveries(spark, data_dir, output_dir=warehouse.root)

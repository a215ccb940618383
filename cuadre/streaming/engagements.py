"""Streaming jobs for engagements and their raw input lines."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    struct,
    to_date,
    when,
    xxhash64,
)

from cuadre.functions.dates import truncate_to_month
from cuadre.functions.money import precise_divide, whole
from cuadre.loading import lines
from cuadre.operators.constraints import REASON, apply_constraints
from cuadre.operators.rows import build_date_pruning_filter, select_max_per_key
from cuadre.operators.skew import join_dimension
from cuadre.reports.consulting.engagements import fee_aggregates, with_sector
from cuadre.rules import within_fee_limit
from cuadre.sources.folders import Folder
from cuadre.sources.partitions import PartitionedTable
from cuadre.sources.schemas import INPUT_SCHEMAS
from cuadre.sources.staging import staged
from cuadre.sources.tables import StoredTable
from cuadre.streaming.job import AppendStreamJob, UpdateStreamJob

SECTOR_FEE_SCHEMA = """
    fee_month date, cod_sector int, jobs bigint, total_fees bigint, mean_fee bigint,
    min_fee bigint, max_fee bigint
"""


class LineIntake(AppendStreamJob):
    """Parse and validate incoming lines, partitioning them into accepted and quarantined."""

    name = "line_intake"
    source = "asesoria_carga"
    columns = f"{lines.REJECTED_COLUMNS}, outcome string"
    partition_by = ("outcome",)

    def changes(self, source_df: DataFrame) -> DataFrame:
        validated_df = apply_constraints(
            lines.parse_lines(source_df),
            [lines.build_completeness_check(), within_fee_limit("fee")],
        )
        outcome = when(isnull(REASON), "accepted").otherwise("quarantined")
        return validated_df.withColumn("outcome", outcome)

    def typed(self) -> DataFrame:
        return lines.select_valid_lines(
            self.stored().filter("outcome = 'accepted'").drop("outcome")
        )

    def quarantine(self) -> DataFrame:
        return self.stored().filter("outcome = 'quarantined'").drop("outcome")

    def result(self) -> DataFrame:
        """Return accepted and quarantined line counts and total accepted fees per arrival day."""
        arrival_day = to_date("recibido").alias("arrival_day")
        return lines.compute_line_totals(self.typed(), self.quarantine(), arrival_day)


class LatestEngagements(UpdateStreamJob):
    """Keep the most recently received parseable line for each engagement.

    Recency is determined from the lines' own columns, so files may arrive out of order. A
    micro-batch overwrites only the start-month partitions that its lines belong to.
    """

    name = "latest_engagements"
    source = "asesoria_carga"

    @cached_property
    def table(self) -> PartitionedTable:
        schema = f"{lines.ACCEPTED_COLUMNS}, start_month date"
        return self.warehouse.partitioned_table(self.name, "start_month", schema)

    def changes(self, source_df: DataFrame) -> DataFrame:
        valid_df = lines.select_valid_lines(
            apply_constraints(
                lines.parse_lines(source_df), [lines.build_completeness_check()]
            )
        )
        return valid_df.withColumn("start_month", truncate_to_month("start_date"))

    def store(self, changes_df: DataFrame, batch_label: str) -> None:
        if not self.table.includes(batch_label):
            existing_df = self.table.read().filter(
                self.table.in_partitions_of(changes_df)
            )
            combined_df = existing_df.unionByName(changes_df)
            latest_df = select_max_per_key(
                combined_df, lines.LINE_KEY, lines.LINE_RECENCY_ORDER
            )
            self.table.replace_partitions(latest_df, change=batch_label)

    def result(self) -> DataFrame:
        return self.table.read().select(*lines.LINE_KEY, "linea", "fee", "end_date")


class SectorFees(UpdateStreamJob):
    """Maintain fee statistics per sector and end month over deduplicated rows.

    Duplicates can arrive arbitrarily late, so all distinct rows are stored in a table partitioned
    by month, and each micro-batch is deduplicated against only the partitions it touches.
    Executors hold no state.
    """

    name = "sector_fees"
    source = "asesoria"

    @cached_property
    def table(self) -> StoredTable:
        return self.warehouse.table(self.name, SECTOR_FEE_SCHEMA)

    @cached_property
    def _seen_path(self) -> str:
        path = self.warehouse.path(f"{self.name}_seen")
        Folder(self.warehouse.spark, path).make()
        return path

    def changes(self, source_df: DataFrame) -> DataFrame:
        ended_df = source_df.filter(isnotnull("fin_asesoria"))
        return ended_df.withColumn("fee_month", truncate_to_month("fin_asesoria"))

    def store(self, changes_df: DataFrame, batch_label: str) -> None:
        """Update the statistics, then record the new rows as seen.

        Rows are recorded last, so a retry skips the committed statistics and records the rest.
        """
        with staged(changes_df.distinct()) as distinct_df, staged(
            self.unseen(distinct_df)
        ) as new_df:
            if not self.table.includes(batch_label):
                self.table.publish(self._updated(new_df), changes=[batch_label])
            self.remember(new_df)

    def result(self) -> DataFrame:
        return self.table.read()

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows of a deduplicated ``df`` that were not in any earlier micro-batch.

        Stored rows are prefiltered by the batch's hashes, so only likely duplicates are shuffled.
        """
        reader = self.warehouse.spark.read.schema(
            f"{INPUT_SCHEMAS[self.source]}, fee_month date"
        )
        partition_filter = build_date_pruning_filter(
            "fee_month", df.select("fee_month")
        )
        seen_df = reader.parquet(self._seen_path).filter(partition_filter)
        row_struct = struct(*df.columns)
        row_hash = xxhash64(*df.columns).alias("hash")
        hashed_df = seen_df.select(row_struct.alias("seen"), row_hash)
        hash_matches_df = join_dimension(
            hashed_df, df.select(row_hash), "hash", "left_semi"
        )
        return df.join(hash_matches_df, row_struct == col("seen"), "left_anti")

    def remember(self, df: DataFrame) -> None:
        writer = df.hint("rebalance", "fee_month").write.partitionBy("fee_month")
        writer.parquet(self._seen_path, mode="append")

    def _updated(self, new_df: DataFrame) -> DataFrame:
        batch_stats_df = (
            with_sector(new_df, self.inputs.companies)
            .groupBy("fee_month", "cod_sector")
            .agg(count("*").alias("jobs"), *fee_aggregates())
        )
        return (
            batch_stats_df.unionByName(self.table.read())
            .groupBy("fee_month", "cod_sector")
            .agg(
                F.sum("jobs").alias("jobs"),
                F.sum("total_fees").alias("total_fees"),
                whole(precise_divide(F.sum("total_fees"), F.sum("jobs"))).alias(
                    "mean_fee"
                ),
                F.min("min_fee").alias("min_fee"),
                F.max("max_fee").alias("max_fee"),
            )
        )

"""Incremental loads that keep engagements and companies co-bucketed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cuadre.execution import run_concurrently
from cuadre.functions.money import total
from cuadre.loading import lines
from cuadre.sources.buckets import estimate_bucket_count, rebucket_if_needed
from cuadre.sources.inputs import Inputs
from cuadre.sources.warehouse import Warehouse

_KEY = "cod_empresa"


class BucketedEngagements:
    """Engagements and companies, co-bucketed so that joins stay shuffle-free across appends."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.engagements = warehouse.bucketed_table("company_engagements", _KEY)
        self.companies = warehouse.bucketed_table("engaged_companies", _KEY)
        self.quarantine = warehouse.table(
            "company_engagements_quarantine", lines.REJECTED_COLUMNS
        )

    def open(self, engagements: DataFrame, companies: DataFrame) -> None:
        """Refresh the companies table, and load the engagements if their table does not exist."""
        table, writes = self.engagements, []
        if table.exists():
            num_buckets = table.layout().buckets
        else:
            num_buckets = estimate_bucket_count(engagements, companies)
            order = ["fin_asesoria"]
            writes.append(
                partial(table.publish_skewed, engagements, num_buckets, sort_by=order)
            )
        run_concurrently(
            table.spark,
            [*writes, partial(self.companies.publish, companies, num_buckets)],
        )

    def take(self, raw_lines: DataFrame) -> None:
        """Append each pending batch's valid lines, in order, and quarantine the invalid ones.

        Engagements are written last, so their commit marks a batch as complete. Both tables are
        then rebucketed if the engagements need more buckets.
        """
        pending = lines.get_pending_batches(raw_lines, self.engagements.includes)
        for label, batch in pending.items():
            self.quarantine.append(lines.refused(batch), change=label)
            self.engagements.append(
                lines.to_engagements(lines.select_valid_lines(batch)), change=label
            )
        rebucket_if_needed(self.engagements, self.companies)

    def totals(self) -> DataFrame:
        """Aggregate engagements by company code. Unmatched codes have a null name and sector."""

        def aggregate_by_company(
            engagements: DataFrame, companies: DataFrame
        ) -> DataFrame:
            totals = engagements.groupBy(_KEY).agg(
                count("*").alias("engagements"),
                total("honorario").alias("fees"),
                F.max("fin_asesoria").alias("last_end"),
            )
            return totals.join(
                companies.select(_KEY, "nombre_empresa", "cod_sector"), _KEY, "left"
            )

        return self.engagements.match(self.companies, aggregate_by_company)


def append_to_buckets(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Append new batches to the bucketed engagements table, and return fee totals by company.

    Every valid line becomes a new engagement; ``upsert_engagements`` treats lines as corrections.
    """
    inputs = Inputs(spark, data_dir)
    tables = BucketedEngagements(Warehouse(spark, output_dir))
    tables.open(inputs.engagements, inputs.companies)
    tables.take(inputs.engagement_lines)
    return tables.totals()

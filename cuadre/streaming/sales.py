"""Streaming job for ticket sales."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cuadre.reports.staff.tickets import (
    REPORTED_SALES,
    cashier_categories,
    sales_by_seller,
)
from cuadre.sources.inputs import filter_tickets
from cuadre.sources.tables import StoredTable
from cuadre.streaming.job import UpdateStreamJob

CASHIER_TOTALS_SCHEMA = (
    "numrut bigint, tickets bigint, sold bigint, commission bigint, bonus bigint"
)


class CashierTotals(UpdateStreamJob):
    """Maintain each cashier's tickets, sales, commission and bonus. State is one row per seller."""

    name = "cashier_totals"
    source = "comprobante"

    @cached_property
    def table(self) -> StoredTable:
        return self.warehouse.table(self.name, CASHIER_TOTALS_SCHEMA)

    def changes(self, source_df: DataFrame) -> DataFrame:
        return sales_by_seller(filter_tickets(source_df))

    def store(self, changes_df: DataFrame, batch_label: str) -> None:
        if not self.table.includes(batch_label):
            categories_df = cashier_categories(self.inputs.codes)
            cashiers_df = self.inputs.staff.join(
                categories_df, "id_categoria", "left_semi"
            )
            updated_df = changes_df.join(cashiers_df, "numrut", "left_semi")
            unchanged_df = self.table.read().join(changes_df, "numrut", "left_anti")
            self.table.publish(
                unchanged_df.unionByName(updated_df), changes=[batch_label]
            )

    def result(self) -> DataFrame:
        """Return the cashiers whose cumulative sales exceed the reporting threshold."""
        return self.table.read().filter(col("sold") > REPORTED_SALES)

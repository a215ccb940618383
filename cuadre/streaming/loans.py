"""Streaming jobs for loan and return records."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, isnotnull, isnull

from cuadre.reports.library.fines import compute_fines, is_returned_late
from cuadre.sources.inputs import Inputs
from cuadre.sources.warehouse import Warehouse
from cuadre.streaming.job import AppendStreamJob, UpdateStreamJob, deduplicate_stream

OPEN_LOAN_SCHEMA = "prestamoid bigint, libroid bigint, due date"
BOOK_SCHEMA = "libroid bigint, open_loans bigint, overdue_loans bigint, oldest_due date"
LEDGER_SCHEMA = """
    prestamoid bigint, alumnoid bigint, libroid bigint, fecha_termino date, fecha_entrega date,
    days_late int, net_fine bigint
"""

_LOAN_KEY = ["prestamoid", "libroid"]
_LATE_RETURN_COLUMNS = [
    "prestamoid",
    "alumnoid",
    "libroid",
    "fecha_termino",
    "fecha_entrega",
]


class OpenLoans(UpdateStreamJob):
    """Maintain open and overdue loan counts per book.

    Closed loans stay in the streaming state, so a stale record cannot reopen one. Only open loans
    are stored, so the cost of a micro-batch scales with those rather than with the full history.
    """

    name = "open_loans"
    source = "prestamo"

    def __init__(
        self, inputs: Inputs, warehouse: Warehouse, *, run_date: date | None = None
    ) -> None:
        """Without a ``run_date``, each micro-batch counts overdue loans as of the day it runs."""
        super().__init__(inputs, warehouse)
        self.run_date = run_date
        self.loans = warehouse.table(self.name, OPEN_LOAN_SCHEMA)
        self.books = warehouse.table(f"{self.name}_by_book", BOOK_SCHEMA)

    def changes(self, source_df: DataFrame) -> DataFrame:
        return (
            source_df.filter(isnotnull("libroid"))
            .groupBy(*_LOAN_KEY)
            .agg(
                F.max("fecha_termino").alias("due"),
                F.max("fecha_entrega").alias("returned"),
            )
        )

    def store(self, changes_df: DataFrame, batch_label: str) -> None:
        if not self.loans.includes(batch_label):
            unchanged_df = self.loans.read().join(changes_df, _LOAN_KEY, "left_anti")
            still_open_df = changes_df.filter(isnull("returned")).drop("returned")
            self.loans.publish(
                unchanged_df.unionByName(still_open_df), changes=[batch_label]
            )
        if not self.books.includes(batch_label):
            self.books.publish(self._by_book(self.loans.read()), changes=[batch_label])

    def result(self) -> DataFrame:
        return self.books.read()

    def _by_book(self, open_loans_df: DataFrame) -> DataFrame:
        return open_loans_df.groupBy("libroid").agg(
            count("*").alias("open_loans"),
            count_if(col("due") < (self.run_date or date.today())).alias(
                "overdue_loans"
            ),
            F.min("due").alias("oldest_due"),
        )


class FineLedger(AppendStreamJob):
    """Append one fine per late return, ignoring duplicate records.

    Prices and courses are read from the files present when the stream starts. Skewed book and
    student keys are detected by sampling the stored loans.
    """

    name = "fine_ledger"
    source = "prestamo"
    columns = LEDGER_SCHEMA

    def changes(self, source_df: DataFrame) -> DataFrame:
        inputs = self.inputs
        distinct_df = deduplicate_stream(
            source_df.filter(is_returned_late()).select(*_LATE_RETURN_COLUMNS)
        )
        late_returns_df = distinct_df.withColumn(
            "days_late", datediff("fecha_entrega", "fecha_termino")
        )
        people_df = inputs.people.select("numrun", "carreraid")
        fines_df = compute_fines(
            late_returns_df,
            people_df,
            inputs.products,
            inputs.codes,
            sample_from=inputs.loans,
        )
        return fines_df.filter(isnotnull("course")).select(
            *late_returns_df.columns, "net_fine"
        )

    def result(self) -> DataFrame:
        return self.stored()

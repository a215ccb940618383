"""Posting card payments to the instalment ledger, rewriting only the affected partitions."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from cuadre.defaults import RUN_DATE
from cuadre.execution import run_concurrently
from cuadre.functions.columns import fill_null
from cuadre.functions.dates import truncate_to_month, month_start
from cuadre.functions.money import total
from cuadre.operators.constraints import REASON
from cuadre.operators.rows import union_all, update_where
from cuadre.operators.skew import join_dimension
from cuadre.parameters import require
from cuadre.sources.inputs import Inputs
from cuadre.sources.schemas import INPUT_SCHEMAS, INSTALMENT_KEY
from cuadre.sources.staging import stage
from cuadre.sources.warehouse import Warehouse

DUE_MONTH = "due_month"
LEDGER_COLUMNS = f"""
    {INPUT_SCHEMAS["cuota"]}, payments bigint, monto_pagado bigint, fecha_pago date, last_run int,
    {DUE_MONTH} date
"""

_KEY = list(INSTALMENT_KEY)
_THROUGH, _REVERSED = "through-", "reversed-"


class InstalmentLedger:
    """Instalments and their payment totals, partitioned by due month.

    Each run posts the payments dated after the previous run's end date. That watermark is committed
    atomically with the rows, so repeating or restarting a run never posts a payment twice. Each run
    also writes a journal of its postings per instalment, which allows it to be reversed.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.table = warehouse.partitioned_table(
            "instalments", DUE_MONTH, LEDGER_COLUMNS, sort_by=_KEY
        )
        unposted_schema = f"{INPUT_SCHEMAS['pago']}, {REASON} string"
        self.unposted = warehouse.table("unposted_payments", unposted_schema)
        self._journals = warehouse.table("posting_journal")

    def open(self, instalments: DataFrame) -> None:
        """Create the ledger from the distinct instalments, all unpaid, if it does not exist."""
        if not self.table.exists():
            defaults = dict.fromkeys(
                ("monto_pagado", "fecha_pago", "last_run"), lit(None)
            )
            defaults |= {
                "payments": lit(0),
                DUE_MONTH: truncate_to_month("fecha_venc_cuota"),
            }
            self.table.publish(instalments.distinct().withColumns(defaults))

    def read(self) -> DataFrame:
        return self.table.read().drop(DUE_MONTH)

    def runs(self) -> list[date]:
        """Return the end date of each committed run, including reversed runs."""
        return list(map(date.fromisoformat, self._labels(_THROUGH)))

    def reversed_runs(self) -> set[int]:
        return set(map(int, self._labels(_REVERSED)))

    def post(self, payments: DataFrame, end_date: date) -> None:
        """Atomically post the payments up to and including ``end_date``."""
        if draft := self.prepare(payments, end_date):
            self.table.commit(draft)

    def prepare(self, payments: DataFrame, end_date: date) -> str | None:
        """Write a run and return its uncommitted draft, or None if the period is already posted."""
        runs, label = self.runs(), f"{_THROUGH}{end_date}"
        if runs and end_date <= runs[-1]:
            return None
        payment_date = col("fecha_pago")
        in_period = (payment_date <= end_date) & (
            payment_date > runs[-1] if runs else True
        )
        new_payments = payments.filter(in_period).distinct()
        instalment_totals = new_payments.groupBy(_KEY).agg(
            count("*").alias("received"),
            total("monto_pagado").alias("amount"),
            F.max(payment_date).alias("latest"),
        )
        journal = self._journals.publish(instalment_totals, changes=[label])
        matched_keys, partition_rows = self._find(journal)
        unmatched = join_dimension(
            new_payments, matched_keys, _KEY, "left_anti", sample_from=payments
        )
        writes = (
            partial(
                self.table.draft,
                _apply_payments(partition_rows, journal, len(runs) + 1),
                change=label,
            ),
            partial(
                self._set_aside,
                unmatched,
                payments.filter(payment_date.isNull()),
                label,
            ),
        )
        return run_concurrently(payments.sparkSession, writes)[0]

    def reverse(self, run: int) -> None:
        """Reverse a run, given its 1-based number. The reversal is atomic and idempotent.

        Affected instalments are recomputed from the journals of the remaining runs, including later
        ones, so subsequent corrections to the source payments have no effect on the result.
        The run keeps its number and date range, and later runs do not repost those dates.
        """
        runs = self.runs()
        reversed_runs = self.reversed_runs()
        require(
            1 <= run <= len(runs), f"run must be one of the {len(runs)} that are posted"
        )
        if run in reversed_runs:
            return
        journals = {
            number: self._journals.read_as(f"{_THROUGH}{end_date}").withColumn(
                "run", lit(number)
            )
            for number, end_date in enumerate(runs, 1)
            if number not in reversed_runs
        }
        matched_keys, partition_rows = self._find(journals[run])
        entries = union_all(journals.values()).join(matched_keys, _KEY, "left_semi")
        self.table.replace_partitions(
            _reverse_run(partition_rows, entries, run), change=f"{_REVERSED}{run}"
        )

    def _find(self, journal: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the ledger keys that match ``journal``, and all rows in their partitions."""
        # Scan only the keys to find the affected partitions, then read full rows from just those.
        ledger = self.table.read()
        matched_keys = stage(
            ledger.select(*_KEY, DUE_MONTH).join(journal, _KEY, "left_semi")
        )
        return matched_keys, ledger.filter(self.table.in_partitions_of(matched_keys))

    def _labels(self, prefix: str) -> list[str]:
        labels = [
            label
            for version in self.table.versions.history()
            for label in version.changes
        ]
        return [
            label.removeprefix(prefix) for label in labels if label.startswith(prefix)
        ]

    def _set_aside(self, unmatched: DataFrame, undated: DataFrame, label: str) -> None:
        """Quarantine unposted payments, deduplicating because undated ones recur in every run."""
        existing = self.unposted.read()
        reason = when(isnull("fecha_pago"), "undated").otherwise("unmatched")
        rejects = (
            undated.unionByName(unmatched)
            .withColumn(REASON, reason)
            .select(existing.columns)
        )
        self.unposted.append(rejects.distinct().subtract(existing), change=label)


def _apply_payments(instalments: DataFrame, journal: DataFrame, run: int) -> DataFrame:
    updates = {
        "payments": col("payments") + col("received"),
        "monto_pagado": fill_null("monto_pagado", 0) + col("amount"),
        "fecha_pago": greatest("fecha_pago", "latest"),
        "last_run": run,
    }
    return update_where(
        instalments.join(journal, _KEY, "left"), isnotnull("received"), updates
    )


def _reverse_run(instalments: DataFrame, entries: DataFrame, run: int) -> DataFrame:
    """Recompute totals for the instalments with journal ``entries``, excluding ``run``."""
    is_other_run = col("run") != run
    totals = {
        "payments": total("received", where=is_other_run),
        "monto_pagado": F.sum(when(is_other_run, col("amount"))),
        "fecha_pago": F.max(when(is_other_run, col("latest"))),
        "last_run": F.max(when(is_other_run, col("run"))),
    }
    totals_struct = struct(
        *[value.alias(name) for name, value in totals.items()]
    ).alias("rest")
    joined = instalments.join(entries.groupBy(_KEY).agg(totals_struct), _KEY, "left")
    return update_where(
        joined, isnotnull("rest"), {name: col("rest")[name] for name in totals}
    )


def _get_run_end_dates(run_date: date) -> list[date]:
    """Return the end of the previous month, the day before ``run_date``, and ``run_date``."""
    return [
        month_start(run_date) - timedelta(days=1),
        run_date - timedelta(days=1),
        run_date,
    ]


def post_payments(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Post payments in three runs: prior months, earlier days of this month, and the run date.

    The third run is deliberately stopped before its commit, restarted and then replayed, so that
    every execution exercises the crash recovery path.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    ledger = InstalmentLedger(warehouse)
    ledger.open(inputs.instalments)
    for end_date in _get_run_end_dates(run_date)[:-1]:
        ledger.post(inputs.payments, end_date)
    ledger.prepare(inputs.payments, run_date)

    restarted = InstalmentLedger(Warehouse(spark, warehouse.root))
    for _ in range(2):
        restarted.post(inputs.payments, run_date)
    return restarted.read()


def reverse_posted_run(
    spark: SparkSession,
    data_dir: str,
    *,
    run: int = 2,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Reverse an incorrectly posted run, rewriting only the affected due-month partitions.

    Payments are first posted up to the run date, using the same runs as ``post_payments``.
    """
    inputs = Inputs(spark, data_dir)
    ledger = InstalmentLedger(Warehouse(spark, output_dir))
    ledger.open(inputs.instalments)
    for end_date in _get_run_end_dates(run_date):
        ledger.post(inputs.payments, end_date)
    ledger.reverse(run)
    return ledger.read()

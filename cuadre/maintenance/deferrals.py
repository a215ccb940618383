"""Payment holidays, which defer the instalments due in a period to the end of their plans.

Only the ledger partitions within the holiday are rewritten. Deferred rows are appended to the many
target partitions, and the whole change is committed atomically.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    greatest,
    isnotnull,
    lit,
    when,
)

from cuadre.defaults import RUN_DATE
from cuadre.functions.columns import fill_null
from cuadre.functions.dates import Period, month_index, truncate_to_month, month_start
from cuadre.maintenance.postings import DUE_MONTH, InstalmentLedger
from cuadre.operators.rows import update_where
from cuadre.operators.skew import join_dimension
from cuadre.parameters import require
from cuadre.sources.inputs import Inputs
from cuadre.sources.schemas import INSTALMENT_KEY, TRANSACTION_KEY
from cuadre.sources.staging import stage
from cuadre.sources.warehouse import Warehouse

_CARD, _DUE = "nro_tarjeta", "fecha_venc_cuota"


def plan_deferrals(
    ledger: DataFrame, holiday: Period, arrears_cutoff: date
) -> DataFrame:
    """Return ``deferred_from`` and ``deferred_to`` for outstanding instalments due in ``holiday``.

    The holiday must span whole months. Cards with an outstanding instalment due before
    ``arrears_cutoff`` are excluded. A plan's first deferred instalment moves to the month after
    both the plan and the holiday have ended, and the others shift by the same number of months.
    Each keeps its day of the month, clamped to the last day of a shorter month.
    """
    is_outstanding = col("valor_cuota") > fill_null("monto_pagado", 0)
    is_deferrable = is_outstanding & holiday.contains(DUE_MONTH)
    resume_month = greatest(month_index(F.max(_DUE)) + 1, month_index(lit(holiday.end)))
    plans = ledger.groupBy(*TRANSACTION_KEY).agg(
        (resume_month - month_index(F.min(when(is_deferrable, col(_DUE))))).alias(
            "months_later"
        ),
        bool_or(is_outstanding & (col(_DUE) < arrears_cutoff)).alias("behind"),
    )
    plans = stage(plans.filter(col("behind") | isnotnull("months_later")))
    cards_in_arrears = plans.filter("behind").select(_CARD).distinct()
    eligible_plans = join_dimension(plans, cards_in_arrears, _CARD, "left_anti")
    return join_dimension(
        ledger.filter(is_deferrable), eligible_plans, TRANSACTION_KEY
    ).select(
        *INSTALMENT_KEY,
        col(_DUE).alias("deferred_from"),
        add_months(_DUE, "months_later").alias("deferred_to"),
    )


def apply_payment_holiday(
    warehouse: Warehouse, holiday: Period, arrears_cutoff: date
) -> None:
    """Defer instalments in the stored ledger. Idempotent per holiday start month.

    The old and new due dates are recorded in a version of ``deferrals``. Payments are matched by
    instalment key, so later postings and reversals still apply to the deferred rows.
    """
    table = InstalmentLedger(warehouse).table
    label = f"holiday-{holiday.start}"
    if table.includes(label):
        return
    planned = plan_deferrals(table.read(), holiday, arrears_cutoff)
    deferrals = warehouse.table("deferrals").publish(planned, changes=[label])

    def apply_deferrals(instalments: DataFrame) -> DataFrame:
        updates = {
            _DUE: col("deferred_to"),
            DUE_MONTH: truncate_to_month("deferred_to"),
        }
        joined = instalments.join(deferrals, list(INSTALMENT_KEY), "left")
        return update_where(joined, isnotnull("deferred_to"), updates)

    affected_months = deferrals.select(
        truncate_to_month("deferred_from").alias(DUE_MONTH)
    )
    table.rewrite(affected_months, apply_deferrals, change=label)


def defer_instalments(
    spark: SparkSession,
    data_dir: str,
    *,
    months: int = 2,
    grace_days: int = 30,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply a payment holiday starting next month, and return the full updated ledger.

    Payments up to the run date are posted first. Cards with an instalment more than ``grace_days``
    overdue are not eligible.
    """
    require(
        months >= 1 and grace_days >= 0,
        "months must be at least 1, and grace_days at least 0",
    )
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    ledger = InstalmentLedger(warehouse)
    ledger.open(inputs.instalments)
    ledger.post(inputs.payments, run_date)
    holiday = Period(month_start(run_date, 1), month_start(run_date, 1 + months))
    apply_payment_holiday(warehouse, holiday, run_date - timedelta(days=grace_days))
    return ledger.read().drop("last_run")

"""Allocation of each card's overpayments and unmatched payments to its oldest open instalments."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from cuadre.defaults import RUN_DATE
from cuadre.functions.columns import clamp
from cuadre.functions.money import total
from cuadre.operators.running import with_running_totals
from cuadre.operators.slices import apply_in_slices
from cuadre.reports.cards.arrears import build_instalment_movements
from cuadre.sources.inputs import Inputs
from cuadre.sources.schemas import INSTALMENT_KEY, TRANSACTION_KEY
from cuadre.sources.sizing import looks_small, compute_task_count
from cuadre.sources.staging import stage
from cuadre.sources.warehouse import Warehouse

CARD_KEY = "nro_tarjeta"
ALLOCATION_ORDER = ("due_date", "nro_transaccion", "nro_cuota")


def instalment_balances(
    instalments: DataFrame, payments: DataFrame, run_date: date
) -> DataFrame:
    """Compute each instalment's outstanding amount (``open_before``) or overpayment (``credit``).

    Payments that match no instalment get a row with a null ``due_date`` and count fully as credit.
    """
    movements = build_instalment_movements(
        instalments, payments.filter(col("fecha_pago") <= run_date)
    )
    due_date = F.max("due")
    balance = total("value") - total("paid")
    outstanding = when(due_date.isNotNull() & (balance > 0), balance).otherwise(0)
    return movements.groupBy(*INSTALMENT_KEY).agg(
        due_date.alias("due_date"),
        outstanding.alias("open_before"),
        (outstanding - balance).alias("credit"),
    )


def card_credits(balances: DataFrame) -> DataFrame:
    """Compute each card's total ``credit`` and the ``credit_left`` after allocation."""
    credit = F.sum("credit")
    remaining = credit - clamp(credit, 0, F.sum("open_before"))
    return balances.groupBy(CARD_KEY).agg(
        credit.alias("credit"), remaining.alias("credit_left")
    )


def allocate_credits(balances: DataFrame, credits: DataFrame) -> DataFrame:
    """Allocate each card's credit to its instalments, oldest first. Negative credit is not applied.

    The credit is unioned in as a row that sorts before the card's instalments, so one running-total
    pass covers both credit and debts. This avoids joining or buffering all rows of a skewed card.
    """
    debts = balances.filter(isnotnull("due_date")).drop("credit")
    opening_credits = credits.filter(col("credit") != 0).select(CARD_KEY, "credit")
    entries = debts.unionByName(opening_credits, allowMissingColumns=True)
    num_tasks = None if looks_small(entries) else compute_task_count(entries)
    total_columns = {"available": "credit", "claimed": "open_before"}
    available_credit = col("available")
    cumulative_debt = col("claimed")
    open_before = col("open_before")
    allocated = clamp(
        available_credit - (cumulative_debt - open_before), 0, open_before
    )
    return (
        with_running_totals(
            entries, [CARD_KEY], ALLOCATION_ORDER, total_columns, num_tasks
        )
        .filter(isnotnull("due_date"))
        .select(
            *debts.columns,
            allocated.alias("allocated"),
            (open_before - allocated).alias("open_after"),
            (available_credit - clamp(available_credit, 0, cumulative_debt)).alias(
                "credit_left"
            ),
        )
    )


def payment_allocation(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output_dir: str | None = None
) -> DataFrame:
    """Apply each card's credit to its oldest open instalments and store the remaining credit."""
    inputs = Inputs(spark, data_dir)
    compute_balances = partial(instalment_balances, run_date=run_date)
    balances = stage(
        apply_in_slices(
            compute_balances, TRANSACTION_KEY, inputs.instalments, inputs.payments
        )
    )
    credits = (
        Warehouse(spark, output_dir)
        .table("card_credits")
        .publish(card_credits(balances))
    )
    return allocate_credits(balances, credits)

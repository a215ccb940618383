"""Reconciliation of card transactions, instalments and payments, and payoff quotes.

The three tables are co-bucketed by transaction key. Deduplication and the matching of payments to
instalments and plans to transactions happen within each bucket, so only aggregates are shuffled.
The key includes the transaction number, so a skewed card is spread across all buckets.
"""

from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, isnotnull, lit, when

from cuadre.defaults import RUN_DATE
from cuadre.execution import run_concurrently
from cuadre.functions.money import total
from cuadre.reports.cards.allocation import CARD_KEY, instalment_balances
from cuadre.reports.cards.arrears import build_instalment_movements
from cuadre.reports.cards.interest import accrue_interest, overdue_stretches
from cuadre.sources.buckets import (
    BucketedTable,
    estimate_bucket_count,
    apply_on_buckets,
)
from cuadre.sources.inputs import Inputs
from cuadre.sources.schemas import INSTALMENT_KEY, TRANSACTION_KEY
from cuadre.sources.warehouse import Warehouse

BUCKETED_TABLE_NAMES = {
    "transaccion": "bucketed_transactions",
    "cuota": "bucketed_instalments",
    "pago": "bucketed_payments",
}


def get_bucketed_card_tables(
    warehouse: Warehouse, inputs: Inputs, *names: str
) -> list[BucketedTable]:
    """Return the named card tables co-bucketed, rewriting only those whose source files changed."""
    # Round up to a power of two to keep the bucket count stable until the tables double in size.
    num_buckets = (
        1
        << (
            estimate_bucket_count(*map(inputs.table, BUCKETED_TABLE_NAMES)) - 1
        ).bit_length()
    )

    def refresh_table(name: str) -> BucketedTable:
        table = warehouse.bucketed_table(BUCKETED_TABLE_NAMES[name], TRANSACTION_KEY)
        table.mirror(inputs.table(name), num_buckets, revision=inputs.revision(name))
        return table

    return run_concurrently(
        warehouse.spark, [partial(refresh_table, name) for name in names]
    )


def reconcile_plans(
    transactions: DataFrame, instalments: DataFrame, payments: DataFrame, run_date: date
) -> DataFrame:
    """Reconcile the agreed, planned and paid amounts of every transaction in any of the tables.

    ``finding`` is the first of these that applies:

    * ``no_transaction``: there are only instalments or payments;
    * ``conflicting_terms``: the transaction's records disagree, so the agreed terms are null;
    * ``no_plan``: instalments were agreed, but there are none;
    * ``wrong_instalments``: the instalments are not numbered from 1 to the agreed count;
    * ``wrong_amount``: their sum is off by more than the rounding tolerance of one peso each;
    * ``unplaced_payments``: a payment references an instalment that is not in the plan.

    Otherwise it is ``sound``. Duplicate rows and payments dated after ``run_date`` are ignored.
    """
    terms = transactions.select(
        *TRANSACTION_KEY,
        col("total_cuotas_transaccion").alias("length"),
        col("monto_total_transaccion").alias("amount"),
    )
    movements = build_instalment_movements(
        instalments, payments.filter(col("fecha_pago") <= run_date)
    )
    terms_differ = (F.min("length") < F.max("length")) | (
        F.min("amount") < F.max("amount")
    )
    # The terms aggregate into a separate row with a null instalment number.
    per_instalment = (
        movements.unionByName(terms, allowMissingColumns=True)
        .groupBy(*INSTALMENT_KEY)
        .agg(
            *[F.max(name).alias(name) for name in ("length", "amount", "value")],
            terms_differ.alias("conflicting"),
            count("paid_on").alias("payments"),
            total("paid").alias("paid"),
        )
    )

    has_conflict = F.max("conflicting")
    agreed_count = F.max("length")
    agreed_amount = F.max("amount")
    in_plan = isnotnull("value")
    planned_count = count("value")
    instalment_no = when(in_plan, col("nro_cuota"))
    shortfall = col("value") - col("paid")
    is_misnumbered = (
        (planned_count != agreed_count)
        | (F.min(instalment_no) != 1)
        | (F.max(instalment_no) != agreed_count)
    )
    finding = (
        when(agreed_count.isNull(), "no_transaction")
        .when(has_conflict, "conflicting_terms")
        .when((planned_count == 0) & (agreed_count > 0), "no_plan")
        .when(is_misnumbered, "wrong_instalments")
        .when(
            ~agreed_amount.between(
                total("value") - planned_count, total("value") + planned_count
            ),
            "wrong_amount",
        )
        .when(total("payments", where=~in_plan) > 0, "unplaced_payments")
        .otherwise("sound")
    )
    return per_instalment.groupBy(*TRANSACTION_KEY).agg(
        when(~has_conflict, agreed_count).alias("instalments_agreed"),
        when(~has_conflict, agreed_amount).alias("amount_agreed"),
        planned_count.alias("instalments_planned"),
        total("value").alias("amount_planned"),
        total("paid", where=in_plan).alias("amount_paid"),
        total(shortfall, where=shortfall > 0).alias("amount_open"),
        total("paid", where=~in_plan).alias("amount_unplaced"),
        finding.alias("finding"),
    )


def reconcile_card_plans(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Reconcile card transactions with their instalments and payments, and flag discrepancies."""
    tables = get_bucketed_card_tables(
        Warehouse(spark, output_dir), Inputs(spark, data_dir), *BUCKETED_TABLE_NAMES
    )
    return apply_on_buckets(partial(reconcile_plans, run_date=run_date), *tables)


def quote_payoffs(
    balances: DataFrame, interest: DataFrame, run_date: date
) -> DataFrame:
    """Compute each card's net balance: open instalments plus late interest, minus credit.

    A positive balance is reported as the ``payoff`` and a negative one as the ``refund``.
    """
    entries = balances.unionByName(
        interest.select(CARD_KEY, "interest"), allowMissingColumns=True
    )
    is_overdue = col("due_date") < run_date
    net_balance = total("open_before") + total("interest") - total("credit")
    return entries.groupBy(CARD_KEY).agg(
        count_if(col("open_before") > 0).alias("open_instalments"),
        total("open_before", where=is_overdue).alias("amount_overdue"),
        total("open_before", where=~is_overdue).alias("amount_to_come"),
        total("interest").alias("late_interest"),
        total("credit").alias("credit"),
        greatest(net_balance, lit(0)).alias("payoff"),
        greatest(-net_balance, lit(0)).alias("refund"),
    )


def card_payoff_quotes(
    spark: SparkSession,
    data_dir: str,
    *,
    daily_percent: Decimal = Decimal("0.1"),
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Quote the payoff amount as of the run date for each card with an instalment or a payment.

    The interest is the total from ``card_interest_accrual`` and the credit is the same as in
    ``payment_allocation``, so the three reports reconcile exactly.
    """
    tables = get_bucketed_card_tables(
        Warehouse(spark, output_dir), Inputs(spark, data_dir), "cuota", "pago"
    )
    balances = apply_on_buckets(
        partial(instalment_balances, run_date=run_date), *tables
    )
    intervals = apply_on_buckets(partial(overdue_stretches, run_date=run_date), *tables)
    return quote_payoffs(balances, accrue_interest(intervals, daily_percent), run_date)

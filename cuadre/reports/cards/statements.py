"""Monthly card statements."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lead,
    lit,
    sequence,
    when,
)

from cuadre.defaults import RUN_DATE
from cuadre.functions.dates import month_index, month_start, month_from_index
from cuadre.functions.money import total
from cuadre.reports.cards.advances import is_advance
from cuadre.sources.inputs import Inputs
from cuadre.sources.warehouse import Warehouse

_MOVEMENT_COLUMNS = ("purchases", "advances", "interest", "payments")


def aggregate_monthly_movements(
    transactions: DataFrame, payments: DataFrame, cutoff: date
) -> DataFrame:
    """Sum deduplicated transactions and payments before ``cutoff`` by card and month index."""
    transaction_rows = transactions.distinct().withColumnRenamed(
        "fecha_transaccion", "day"
    )
    payment_rows = payments.distinct().withColumnRenamed("fecha_pago", "day")
    amount = col("monto_transaccion")
    return (
        transaction_rows.unionByName(payment_rows, allowMissingColumns=True)
        .filter(col("day") < cutoff)
        .groupBy("nro_tarjeta", month_index("day").alias("active_month"))
        .agg(
            total(amount, where=~is_advance()).alias("purchases"),
            total(amount, where=is_advance()).alias("advances"),
            total(col("monto_total_transaccion") - amount).alias("interest"),
            total("monto_pagado").alias("payments"),
        )
    )


def build_statements(
    transactions: DataFrame, payments: DataFrame, cards: DataFrame, run_date: date
) -> DataFrame:
    """Build a statement per known card and completed month since its first movement.

    Inactive months are included. Running balances are computed over monthly aggregates, so even a
    skewed card has only one row per month.
    """
    cutoff = month_start(run_date)
    card_window = Window.partitionBy("nro_tarjeta").orderBy("active_month")
    next_active = coalesce(
        lead("active_month").over(card_window), month_index(lit(cutoff))
    )
    net_change = expr("purchases + advances + interest - payments")
    is_active = col("month") == col("active_month")
    return (
        aggregate_monthly_movements(transactions, payments, cutoff)
        .join(cards.select("nro_tarjeta", "numrun"), "nro_tarjeta")
        .withColumns(
            {
                "closing_balance": F.sum(net_change).over(card_window),
                "until": next_active - 1,
            }
        )
        .withColumn("month", explode(sequence("active_month", "until")))
        .withColumns(
            {
                name: when(is_active, col(name)).otherwise(0)
                for name in _MOVEMENT_COLUMNS
            }
        )
        .select(
            "nro_tarjeta",
            month_from_index("month").alias("statement_month"),
            "numrun",
            (col("closing_balance") - net_change).alias("opening_balance"),
            *_MOVEMENT_COLUMNS,
            "closing_balance",
        )
    )


def card_statements(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output_dir: str | None = None
) -> DataFrame:
    """Store every card's monthly statements, carrying the balance forward between months."""
    inputs = Inputs(spark, data_dir)
    statements = build_statements(
        inputs.transactions, inputs.payments, inputs.cards, run_date
    )
    return Warehouse(spark, output_dir).table("card_statements").publish(statements)

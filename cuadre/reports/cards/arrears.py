"""Card arrears as of the run date and at past month ends.

Instalments and payments are unioned and aggregated by instalment instead of joined. Slicing by
transaction spreads out skewed cards, and map-side aggregation reduces instalments with many
payments. Duplicate rows are dropped, and a payment applies only to the instalment it references.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    isnotnull,
    lag,
    last_day,
    lead,
    lit,
    sequence,
    when,
)

from cuadre.defaults import RUN_DATE
from cuadre.functions.columns import fill_null
from cuadre.functions.dates import month_index, month_start, month_from_index
from cuadre.functions.money import total
from cuadre.operators.slices import apply_in_slices
from cuadre.sources.inputs import Inputs
from cuadre.sources.schemas import INSTALMENT_KEY, TRANSACTION_KEY

# Maximum days overdue (inclusive) for each arrears stage.
ARREARS_STAGES = {"1_30": 30, "31_60": 60, "61_90": 90}


def build_instalment_movements(
    instalments: DataFrame, payments: DataFrame
) -> DataFrame:
    """Union deduplicated instalments (``due``, ``value``) and payments, keyed by instalment."""
    instalment_rows = instalments.distinct().select(
        *INSTALMENT_KEY, "fecha_venc_cuota", "valor_cuota"
    )
    payment_rows = payments.distinct().select(
        *INSTALMENT_KEY, "fecha_pago", "monto_pagado"
    )
    return instalment_rows.toDF(*INSTALMENT_KEY, "due", "value").unionByName(
        payment_rows.toDF(*INSTALMENT_KEY, "paid_on", "paid"), allowMissingColumns=True
    )


def due_instalments(
    instalments: DataFrame, payments: DataFrame, run_date: date
) -> DataFrame:
    """Return each instalment ``due`` before ``run_date``, with its ``value`` and total ``paid``."""
    movements = build_instalment_movements(
        instalments.filter(col("fecha_venc_cuota") < run_date),
        payments.filter(col("fecha_pago") <= run_date),
    )
    return (
        movements.groupBy(*INSTALMENT_KEY)
        .agg(
            F.max("due").alias("due"),
            F.max("value").alias("value"),
            total("paid").alias("paid"),
        )
        .filter(isnotnull("due"))
    )


def compute_total_arrears(
    instalments: DataFrame, payments: DataFrame, cards: DataFrame, run_date: date
) -> DataFrame:
    """Compute due, paid and overdue totals per card with an instalment due before ``run_date``."""
    get_due_instalments = partial(due_instalments, run_date=run_date)
    is_overdue = col("value") > col("paid")
    oldest_overdue = F.min(when(is_overdue, col("due")))
    arrears = (
        apply_in_slices(get_due_instalments, TRANSACTION_KEY, instalments, payments)
        .groupBy("nro_tarjeta")
        .agg(
            count("*").alias("instalments_due"),
            total("value").alias("amount_due"),
            total("paid").alias("amount_paid"),
            count_if(is_overdue).alias("instalments_overdue"),
            total(col("value") - col("paid"), where=is_overdue).alias("amount_overdue"),
            fill_null(datediff(lit(run_date), oldest_overdue), 0).alias("days_overdue"),
        )
    )
    with_holders = arrears.join(
        cards.select("nro_tarjeta", "numrun"), "nro_tarjeta", "left"
    )
    return with_holders.select("nro_tarjeta", "numrun", *arrears.columns[1:])


def overdue_instalments(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Reconcile instalments with payments to report each card's overdue amount and days overdue."""
    inputs = Inputs(spark, data_dir)
    return compute_total_arrears(
        inputs.instalments, inputs.payments, inputs.cards, run_date
    )


def monthly_balances(
    instalments: DataFrame, payments: DataFrame, cutoff: date
) -> DataFrame:
    """Return due instalments' balances (``owed``) by month index range, ``month`` to ``until``."""
    last_month = month_index(lit(cutoff)) - 1
    month = col("month")
    movements = build_instalment_movements(
        instalments.filter(col("fecha_venc_cuota") < cutoff),
        payments.filter(col("fecha_pago") < cutoff),
    )
    instalment_window = Window.partitionBy(*INSTALMENT_KEY).orderBy(month)
    return (
        movements.withColumn("month", month_index(coalesce("due", "paid_on")))
        .groupBy(*INSTALMENT_KEY, month)
        .agg(
            F.max("due").alias("due"), (total("value") - total("paid")).alias("change")
        )
        .select(
            "nro_tarjeta",
            month,
            coalesce(lead(month).over(instalment_window) - 1, last_month).alias(
                "until"
            ),
            F.max("due").over(instalment_window).alias("due"),
            F.sum("change").over(instalment_window).alias("owed"),
        )
        .filter(isnotnull("due"))
    )


def compute_month_end_arrears(
    instalments: DataFrame, payments: DataFrame, run_date: date
) -> DataFrame:
    """Compute the month-end overdue ``amount`` and its ``oldest`` due date per card and month.

    ``month`` is a month index that runs from the card's first due date through the last month that
    ended before ``run_date``.
    """
    cutoff = month_start(run_date)
    last_month = month_index(lit(cutoff)) - 1
    month = col("month")
    compute_balances = partial(monthly_balances, cutoff=cutoff)
    balances = apply_in_slices(compute_balances, TRANSACTION_KEY, instalments, payments)
    # Explode only outstanding balances to one row per month. A settled balance keeps a single row.
    end_month = when(col("owed") > 0, col("until")).otherwise(month)
    is_overdue = (col("owed") > 0) & (col("due") < last_day(month_from_index(month)))
    sparse_arrears = (
        balances.withColumn("month", explode(sequence(month, end_month)))
        .groupBy("nro_tarjeta", month.alias("since"))
        .agg(
            F.min(when(is_overdue, col("due"))).alias("oldest"),
            total("owed", where=is_overdue).alias("amount"),
        )
    )
    # Forward-filling is safe: nothing was overdue in a missing month or the month before the gap.
    next_month = lead("since").over(Window.partitionBy("nro_tarjeta").orderBy("since"))
    return (
        sparse_arrears.withColumn("until", coalesce(next_month - 1, last_month))
        .withColumn("month", explode(sequence("since", "until")))
        .select("nro_tarjeta", month, "oldest", "amount")
    )


def _arrears_stage(days_overdue: Column) -> Column:
    stages = [
        when(days_overdue <= max_days, name)
        for name, max_days in ARREARS_STAGES.items()
    ]
    return coalesce(when(days_overdue.isNull(), "current"), *stages, lit("over_90"))


def compute_roll_rates(arrears: DataFrame) -> DataFrame:
    """Compute month-over-month transition rates of cards between arrears stages."""
    card_window = Window.partitionBy("nro_tarjeta").orderBy("month")
    from_stage_window = Window.partitionBy("month_end", "from_bucket")
    return (
        arrears.withColumn("month_end", last_day(month_from_index("month")))
        .withColumn("to_bucket", _arrears_stage(datediff("month_end", "oldest")))
        .withColumn("from_bucket", lag("to_bucket", default="new").over(card_window))
        .groupBy("month_end", "from_bucket", "to_bucket")
        .agg(count("*").alias("cards"), F.sum("amount").alias("amount_overdue"))
        .withColumn("share", col("cards") / F.sum("cards").over(from_stage_window))
    )


def delinquency_roll_rates(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Report the share of cards moving between arrears stages from each month end to the next."""
    inputs = Inputs(spark, data_dir)
    return compute_roll_rates(
        compute_month_end_arrears(inputs.instalments, inputs.payments, run_date)
    )

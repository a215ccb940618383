"""Late interest on overdue instalments.

A shortfall changes only on payment dates. Interest is therefore computed per interval between
those dates, split at month boundaries, which avoids generating one row per day.
"""

from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    isnotnull,
    lag,
    last_day,
    lead,
    least,
    sequence,
)

from cuadre.defaults import RUN_DATE
from cuadre.functions.columns import fill_null
from cuadre.functions.dates import month_index, month_from_index
from cuadre.functions.money import percent_of, total, whole
from cuadre.operators.slices import apply_in_slices
from cuadre.reports.cards.arrears import build_instalment_movements
from cuadre.sources.inputs import Inputs
from cuadre.sources.schemas import INSTALMENT_KEY, TRANSACTION_KEY


def overdue_stretches(
    instalments: DataFrame, payments: DataFrame, run_date: date
) -> DataFrame:
    """Return each instalment's overdue intervals (``since``, ``until``) of constant ``shortfall``.

    The day of full payment accrues no interest, and a reversal reopens the instalment. Payments are
    pre-aggregated by day, so each window partition has at most one row per calendar day.
    """
    movements = build_instalment_movements(
        instalments.filter(col("fecha_venc_cuota") < run_date),
        payments.filter(col("fecha_pago") <= run_date),
    )
    instalment_window = Window.partitionBy(*INSTALMENT_KEY).orderBy("since")
    return (
        movements.withColumn("since", coalesce(date_add("due", 1), "paid_on"))
        .groupBy(*INSTALMENT_KEY, "since")
        .agg(
            F.max("due").alias("due"), (total("value") - total("paid")).alias("change")
        )
        .select(
            *INSTALMENT_KEY,
            "since",
            fill_null(
                date_sub(lead("since").over(instalment_window), 1), run_date
            ).alias("until"),
            F.max("due").over(instalment_window).alias("due"),
            F.sum("change").over(instalment_window).alias("shortfall"),
        )
        .filter(isnotnull("due") & (col("shortfall") > 0))
        .drop("due")
    )


def accrue_interest(intervals: DataFrame, daily_percent: Decimal) -> DataFrame:
    """Compute the overdue instalment count, days overdue and simple interest per card and month."""
    instalment_window = Window.partitionBy(*INSTALMENT_KEY).orderBy("since")
    month = month_from_index("month")
    days = datediff(least("until", last_day(month)), greatest("since", month)) + 1
    # Count only an instalment's first interval in each month to avoid a distinct count.
    is_first_in_month = ~col("counted_through").eqNullSafe(col("month"))
    peso_days = F.sum(col("shortfall").cast("decimal(19,0)") * days).cast(
        "decimal(28,0)"
    )
    return (
        intervals.withColumn(
            "counted_through", month_index(lag("until").over(instalment_window))
        )
        .withColumn(
            "month", explode(sequence(month_index("since"), month_index("until")))
        )
        .groupBy("nro_tarjeta", month.alias("accrual_month"))
        .agg(
            count_if(is_first_in_month).alias("instalments"),
            F.sum(days).alias("instalment_days"),
            whole(percent_of(peso_days, daily_percent)).alias("interest"),
        )
    )


def card_interest_accrual(
    spark: SparkSession,
    data_dir: str,
    *,
    daily_percent: Decimal = Decimal("0.1"),
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Accrue daily interest on overdue balances and total it per card and month."""
    inputs = Inputs(spark, data_dir)
    build_intervals = partial(overdue_stretches, run_date=run_date)
    intervals = apply_in_slices(
        build_intervals, TRANSACTION_KEY, inputs.instalments, inputs.payments
    )
    return accrue_interest(intervals, daily_percent)

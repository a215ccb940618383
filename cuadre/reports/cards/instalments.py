"""Repayment schedules for card purchases."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    call_function,
    col,
    date_add,
    dayofmonth,
    explode,
    last_day,
    lit,
    sequence,
    when,
)

from cuadre.defaults import RUN_DATE
from cuadre.functions.columns import clamp
from cuadre.functions.dates import month_start
from cuadre.parameters import require
from cuadre.sources.inputs import Inputs
from cuadre.sources.warehouse import Warehouse


def split_into_instalments(
    cards: DataFrame, instalments: int, run_date: date
) -> DataFrame:
    """Split each card's purchase debt into equal interest-free instalments, starting next month.

    The last instalment includes the remainder. The payment day is clamped to each month's range.
    """
    require(instalments >= 1, "instalments must be at least 1")
    instalment_no = col("instalment_no")
    debt = col("cupo_compra") - col("cupo_disp_compra")
    base_amount = call_function("div", debt, lit(instalments))
    remainder = when(instalment_no == instalments, debt % instalments).otherwise(0)
    due_month = add_months(lit(month_start(run_date)), instalment_no)
    payment_day = clamp("dia_pago_mensual", 1, dayofmonth(last_day(due_month)))
    return (
        cards.filter(debt > 0)
        .withColumn("instalment_no", explode(sequence(lit(1), lit(instalments))))
        .select(
            "nro_tarjeta",
            "instalment_no",
            date_add(due_month, payment_day - 1).alias("due_date"),
            (base_amount + remainder).alias("amount"),
        )
    )


def card_instalment_schedule(
    spark: SparkSession,
    data_dir: str,
    *,
    instalments: int = 6,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Store the monthly repayment schedule for each card's purchase debt."""
    schedule = split_into_instalments(
        Inputs(spark, data_dir).cards, instalments, run_date
    )
    return (
        Warehouse(spark, output_dir).table("card_instalment_schedule").publish(schedule)
    )

"""Monthly payslips: each worker's earnings across all lines of business, less deductions."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from cuadre.defaults import RUN_DATE
from cuadre.functions.columns import decode, fill_null
from cuadre.functions.dates import Period
from cuadre.functions.money import percent_of, total, whole
from cuadre.reports.consulting.pay import TRAVEL_ALLOWANCES
from cuadre.reports.rental.agents import compute_letting_commissions
from cuadre.reports.retail.sellers import with_tenure_bonus
from cuadre.sources.code_lists import CodeLookups
from cuadre.sources.inputs import Inputs
from cuadre.sources.warehouse import Warehouse


def build_payslips(
    staff: DataFrame,
    sales: DataFrame,
    properties: DataFrame,
    codes: CodeLookups,
    month: Period,
    meal_allowance: int,
) -> DataFrame:
    """Build a payslip for each worker hired by the end of the month.

    Each pay component is rounded separately, and none is prorated.
    """
    sales_totals = (
        sales.filter(month.contains("fecha"))
        .groupBy(col("numrut_t").alias("numrut"))
        .agg(
            total("neto", where=col("tipo") == "FACTURA").alias("invoiced"),
            total("valor_comision", where=col("tipo") == "TICKET").alias("on_tickets"),
        )
    )
    letting = compute_letting_commissions(
        properties, codes, month.end - timedelta(days=1)
    )
    workers = (
        staff.filter(col("fecing") < month.end)
        .withColumn("pay_month", lit(month.start))
        .join(sales_totals, "numrut", "left")
        .join(letting.select("numrut", "commission"), "numrut", "left")
        .join(codes.lookup("afp", "cod_afp", percent="pension_rate"), "cod_afp", "left")
        .join(
            codes.lookup("isapre", "cod_isapre", percent="health_rate"),
            "cod_isapre",
            "left",
        )
    )
    invoice_commission = fill_null(col("invoiced") * col("comision"), 0)
    earnings = {
        "base_pay": col("sueldo"),
        "sales_commission": invoice_commission + fill_null("on_tickets", 0),
        "letting_commission": col("commission"),
        "tenure_bonus": col("tenure_bonus"),
        "travel_allowance": decode("cod_tpcontrato", TRAVEL_ALLOWANCES, 0),
        "meal_allowance": lit(meal_allowance),
    }
    rounded_earnings = {
        name: fill_null(whole(amount), 0) for name, amount in earnings.items()
    }
    return (
        with_tenure_bonus(workers, codes)
        .select(
            "numrut",
            "pay_month",
            *[amount.alias(name) for name, amount in rounded_earnings.items()],
            sum(rounded_earnings.values()).alias("gross_pay"),
            fill_null(whole(percent_of("sueldo", "pension_rate")), 0).alias("pension"),
            fill_null(whole(percent_of("sueldo", "health_rate")), 0).alias("health"),
        )
        .withColumn("net_pay", expr("gross_pay - pension - health"))
    )


def net_payslip(
    spark: SparkSession,
    data_dir: str,
    *,
    month: date | None = None,
    meal_allowance: int = 40_000,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish one month's payslips (by default last month's), leaving other months unchanged."""
    inputs = Inputs(spark, data_dir)
    period = Period.months_back(month, 0) if month else Period.months_back(run_date, 1)
    payslips = build_payslips(
        inputs.staff,
        inputs.sales,
        inputs.properties,
        inputs.codes,
        period,
        meal_allowance,
    )
    return (
        Warehouse(spark, output_dir)
        .table(f"payslips/{period.start:%Y-%m}")
        .publish(payslips)
    )

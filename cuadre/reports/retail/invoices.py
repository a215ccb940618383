"""Invoice listings, receivables and reconciliation."""

from datetime import date
from math import inf

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    datediff,
    desc_nulls_first,
    isnotnull,
    isnull,
    lit,
    lpad,
    when,
    year,
)

from cuadre.defaults import RUN_DATE
from cuadre.functions.columns import decode, fill_null
from cuadre.functions.dates import Period
from cuadre.functions.display import day_first, pesos, plain_rut, spanish_day
from cuadre.functions.money import total
from cuadre.operators.numbering import add_sequence_column
from cuadre.sources.delimited import read_delimited, write_delimited
from cuadre.sources.inputs import Inputs
from cuadre.sources.warehouse import Warehouse

# Inclusive upper bounds on the totals of small and medium invoices.
SMALL_INVOICE, MEDIUM_INVOICE = 50_000, 100_000
# Payment methods by code. Unmapped codes default to cheque.
PAYMENT_METHODS = {1: "EFECTIVO", 2: "TARJETA DEBITO", 3: "TARJETA CREDITO"}

# Header labels and corresponding schema of the exported files.
EXPORT_LABELS = ("N°", "N° Factura", "Fecha Emisión", "Monto Neto", "Total Factura")
EXPORT_COLUMNS = "line_no bigint, folio bigint, issued string, neto int, total int"


def filter_unpaid(invoices: DataFrame) -> DataFrame:
    return invoices.filter(col("estado") == "EM")


def _newest_first() -> list[Column]:
    return [desc_nulls_first("fecha"), desc_nulls_first("neto"), asc("folio")]


def classify_invoices(invoices: DataFrame, period: Period) -> DataFrame:
    """Classify the invoices in ``period`` by size, sorted by date descending.

    A negative or null total is classified as large.
    """
    amount = col("total")
    size_class = (
        when(amount.between(0, SMALL_INVOICE), "Bajo")
        .when(amount.between(0, MEDIUM_INVOICE), "Medio")
        .otherwise("Alto")
    )
    customer_rut = lpad(plain_rut("numrun_cli", "dvrun_cli"), 10, "0")
    return (
        invoices.filter(period.contains("fecha"))
        .orderBy(*_newest_first())
        .select(
            "folio",
            spanish_day("fecha").alias("issued"),
            year("fecha").alias("issue_year"),
            when(isnotnull("numrun_cli"), customer_rut).alias("customer_rut"),
            pesos("neto").alias("net"),
            pesos("iva").alias("tax"),
            pesos("total").alias("total"),
            size_class.alias("size_class"),
            decode("codpago", PAYMENT_METHODS, "CHEQUE").alias("payment"),
        )
    )


def invoice_analysis(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """List last year's invoices with their size class and payment method."""
    return classify_invoices(
        Inputs(spark, data_dir).invoices, Period.year(run_date.year - 1)
    )


def age_receivables(invoices: DataFrame, run_date: date) -> DataFrame:
    """Sum unpaid invoices by customer and aging bucket. Due dates default to the issue date."""
    days_overdue = datediff(lit(run_date), coalesce("f_vencimiento", "fecha"))
    return (
        filter_unpaid(invoices)
        .groupBy("numrun_cli")
        .agg(
            count("*").alias("invoices"),
            total("total", where=days_overdue <= 0).alias("not_due"),
            total("total", where=days_overdue.between(1, 30)).alias("overdue_1_30"),
            total("total", where=days_overdue.between(31, 90)).alias("overdue_31_90"),
            total("total", where=days_overdue > 90).alias("overdue_over_90"),
            total("total", where=days_overdue.isNull()).alias("undated"),
            total("total").alias("open_total"),
        )
    )


def receivables_aging(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Report each customer's outstanding invoice balance, bucketed by days overdue."""
    return age_receivables(Inputs(spark, data_dir).invoices, run_date)


def reconcile_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Full outer join header totals to aggregated line item totals on invoice ID."""

    def finite_or_zero(column: str) -> Column:
        return when(F.abs(column) < inf, col(column)).otherwise(0.0)

    line_amount = (
        finite_or_zero("l_extendedprice")
        * (1 - finite_or_zero("l_discount"))
        * (1 + finite_or_zero("l_tax"))
    )
    line_totals = lines.groupBy("l_orderkey").agg(
        count("*").alias("line_count"), F.sum(line_amount).alias("line_total")
    )
    match_status = (
        when(isnull("o_orderkey"), "no_header")
        .when(isnull("l_orderkey"), "no_lines")
        .otherwise("paired")
    )
    return headers.join(
        line_totals, col("o_orderkey") == col("l_orderkey"), "full"
    ).select(
        coalesce("o_orderkey", "l_orderkey").alias("invoice_id"),
        col("o_totalprice").alias("header_total"),
        fill_null("line_count", 0).alias("line_count"),
        fill_null("line_total", 0.0).alias("line_total"),
        match_status.alias("outcome"),
    )


def invoice_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile invoice headers with line items, flagging unmatched records on either side."""
    inputs = Inputs(spark, data_dir)
    return reconcile_lines(inputs.table("orders"), inputs.table("lineitem"))


def number_for_export(invoices: DataFrame) -> DataFrame:
    """Add row numbers to all invoices, newest first, and format their dates for export."""
    projected = invoices.select("folio", "fecha", "neto", "total")
    numbered = add_sequence_column(projected, "line_no", _newest_first())
    return numbered.withColumn("fecha", day_first("fecha"))


def export_sorted_invoices(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export all invoices as delimited text, globally sorted and numbered across files."""
    path = Warehouse(spark, output_dir).versions("invoice_export").next_path()
    write_delimited(
        number_for_export(Inputs(spark, data_dir).invoices), path, header=EXPORT_LABELS
    )
    return read_delimited(spark, path, EXPORT_COLUMNS, header=EXPORT_LABELS)

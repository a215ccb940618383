"""Consistency checks within and across otherwise well-formed records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, struct

from cuadre.defaults import RUN_DATE
from cuadre.functions.columns import fill_null
from cuadre.operators.intervals import count_active_intervals
from cuadre.operators.skew import join_dimension
from cuadre.reports.consulting.companies import CLIENT_IDENTITY_COLUMNS
from cuadre.reports.library.stock import build_lending_periods
from cuadre.sources.inputs import Inputs


def find_unbalanced_invoices(invoices: DataFrame) -> DataFrame:
    """Return invoices whose total is not net plus tax, skipping those with a null amount."""
    difference = col("total").cast("bigint") - col("neto") - col("iva")
    return invoices.filter(difference != 0).select(
        "folio", "neto", "iva", "total", difference.alias("difference")
    )


def check_invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the invoices whose amounts do not add up."""
    return find_unbalanced_invoices(Inputs(spark, data_dir).invoices)


def find_overlapping_loans(loans: DataFrame, run_date: date) -> DataFrame:
    """Return book copies with overlapping loans: first overlap date, peak loans and overlap days.

    A copy may be lent again on its return date. An unreturned copy is on loan through the run date.
    """
    copy_key = ["libroid", "ejemplarid"]
    last_loan_day = fill_null(date_sub("returned", 1), run_date)
    return (
        count_active_intervals(
            build_lending_periods(loans), copy_key, col("fecha_inicio"), last_loan_day
        )
        .filter(col("running") > 1)
        .groupBy(*copy_key)
        .agg(
            F.min("day").alias("first_day"),
            F.max("running").alias("peak_loans"),
            F.sum("days").alias("days_overlapping"),
        )
    )


def check_double_lending(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Find book copies recorded on more than one loan at the same time."""
    return find_overlapping_loans(Inputs(spark, data_dir).loans, run_date)


def find_duplicate_companies(companies: DataFrame) -> DataFrame:
    """Return each duplicate company code with the lowest code registered for the same client."""
    # Use a struct as the join key so that null identity fields compare as equal.
    registrations = companies.select(
        "cod_empresa", struct(*CLIENT_IDENTITY_COLUMNS).alias("client")
    )
    duplicate_clients = (
        registrations.groupBy("client")
        .agg(
            F.min("cod_empresa").alias("first_code"), count("*").alias("registrations")
        )
        .filter(col("registrations") > 1)
    )
    return (
        join_dimension(registrations, duplicate_clients, "client")
        .filter(col("cod_empresa") != col("first_code"))
        .select("cod_empresa", "first_code", "registrations", "client.nombre_empresa")
    )


def check_duplicate_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the companies registered more than once, which the tier view merges into one client."""
    return find_duplicate_companies(Inputs(spark, data_dir).companies)

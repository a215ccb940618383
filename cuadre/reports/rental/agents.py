"""Rental agent earnings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, count, count_if

from cuadre.defaults import RUN_DATE
from cuadre.functions.columns import fill_null
from cuadre.functions.money import total
from cuadre.operators.bands import with_bands
from cuadre.reports.rental.properties import is_let
from cuadre.sources.code_lists import CodeLookups
from cuadre.sources.inputs import Inputs
from cuadre.sources.warehouse import Warehouse


def compute_letting_commissions(
    properties: DataFrame, codes: CodeLookups, as_of: date
) -> DataFrame:
    """Aggregate properties by agent and add the commission.

    The commission is the highest flat amount among the bands that match the number of properties
    leased on ``as_of``.
    """
    is_leased = is_let(as_of)
    portfolios = properties.groupBy(col("numrut_emp").alias("numrut")).agg(
        count("*").alias("properties"),
        count_if(is_leased).alias("properties_let"),
        total("valor_arriendo", where=is_leased).alias("rent_roll"),
    )
    return (
        with_bands(portfolios, codes.bands("comision_arriendo"), "properties_let")
        .withColumn("commission", fill_null(array_max("bands.band_amount"), 0))
        .drop("bands")
    )


def compute_agent_pay(
    properties: DataFrame, staff: DataFrame, codes: CodeLookups, run_date: date
) -> DataFrame:
    """Compute salary plus commission for agents with a matching staff record."""
    return (
        compute_letting_commissions(properties, codes, run_date)
        .join(staff.select("numrut", "sueldo"), "numrut")
        .withColumn("earnings", col("sueldo") + col("commission"))
        .drop("sueldo")
    )


def agent_rental_earnings(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish rental agent earnings for the run date's month, leaving other months unchanged."""
    inputs = Inputs(spark, data_dir)
    earnings = compute_agent_pay(
        inputs.properties, inputs.staff, inputs.codes, run_date
    )
    table = Warehouse(spark, output_dir).table(
        f"agent_rental_earnings/{run_date:%Y-%m}"
    )
    return table.publish(earnings)

"""Prospective tenants by income."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, isnotnull, when

from cuadre.functions.display import grouped_rut, pesos
from cuadre.functions.text import empty_as_null, joined, title_case
from cuadre.parameters import read_whole_number
from cuadre.sources.inputs import Inputs

# Inclusive lower bounds of income bands 1 to 3. Lower incomes fall in band 4.
BAND_1_FROM = 500_001
BAND_2_FROM = 400_000
BAND_3_FROM = 200_000

_NAME_PARTS = ("pnombre", "appaterno", "apmaterno")


def band_by_income(people: DataFrame, min_income: int, max_income: int) -> DataFrame:
    """Assign income bands to people with a mobile number and an income in the given range.

    Rows are sorted by name, with null or empty name parts last.
    """
    income = col("renta")
    band = (
        when(income >= BAND_1_FROM, "TRAMO 1")
        .when(income >= BAND_2_FROM, "TRAMO 2")
        .when(income >= BAND_3_FROM, "TRAMO 3")
        .otherwise("TRAMO 4")
    )
    return (
        people.filter(isnotnull("celular") & income.between(min_income, max_income))
        .withColumns({part: title_case(empty_as_null(part)) for part in _NAME_PARTS})
        .orderBy(*map(asc_nulls_last, _NAME_PARTS), "numrun")
        .select(
            grouped_rut("numrun", "dvrun").alias("rut"),
            joined(*_NAME_PARTS).alias("name"),
            title_case(empty_as_null("direccion")).alias("address"),
            pesos(income).alias("income"),
            col("celular").cast("string").alias("mobile"),
            band.alias("band"),
        )
    )


def customer_income_bands(
    spark: SparkSession,
    data_dir: str,
    *,
    min_income: int | str = "150.000",
    max_income: int | str = "900.000",
) -> DataFrame:
    """List the income band of each customer with a mobile number and an income in the given range.

    The bounds may be passed as strings, with or without dots as thousands separators.
    """
    income_bounds = read_whole_number(min_income), read_whole_number(max_income)
    return band_by_income(Inputs(spark, data_dir).people, *income_bounds)

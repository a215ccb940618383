"""Credit ratings for retail customers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, lpad, upper, when

from cuadre.functions.columns import fill_null
from cuadre.functions.display import pesos, plain_rut
from cuadre.functions.money import percent_of
from cuadre.functions.text import empty_as_null, full_name, text_after
from cuadre.sources.inputs import Inputs

# Upper bounds on credit utilisation, in percent, for good (exclusive) and fair (inclusive) ratings.
# Anything higher is critical.
GOOD_USE_BELOW, FAIR_USE_UP_TO = 50, 80


def _rating() -> Column:
    """Build the credit rating label, with the available credit if good or the balance if fair.

    A null balance is rated critical.
    """
    credit = col("credito").cast("bigint")
    balance = col("saldo")

    def format_rating(label: str, amount: Column) -> Column:
        return concat(lit(f"{label} ( "), pesos(amount), lit(")"))

    return (
        when(
            balance < percent_of(credit, GOOD_USE_BELOW),
            format_rating("Bueno", credit - balance),
        )
        .when(
            balance <= percent_of(credit, FAIR_USE_UP_TO),
            format_rating("Regular", balance),
        )
        .otherwise("Critico")
    )


def rate_customers(people: DataFrame) -> DataFrame:
    """Rate active customers with a positive credit limit, sorted by name.

    Missing contact details are replaced with placeholders.
    """
    mail_domain = fill_null(upper(text_after("mail", "@")), "Correo no registrado")
    return (
        people.filter((col("estado") == "A") & (col("credito") > 0))
        .withColumn("name", full_name("pnombre", "appaterno"))
        .orderBy("name", "numrun")
        .select(
            "numrun",
            lpad(plain_rut("numrun", "dvrun"), 12, "*").alias("rut"),
            "name",
            fill_null(col("telefono").cast("string"), "Sin teléfono").alias("phone"),
            fill_null(col("codcomuna").cast("string"), "Sin comuna").alias("district"),
            col("estado").alias("status"),
            _rating().alias("rating"),
            empty_as_null(mail_domain).alias("mail_domain"),
        )
    )


def customer_credit_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate active customers by credit utilisation."""
    return rate_customers(Inputs(spark, data_dir).people)

"""Monthly pay for retail sellers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col

from cuadre.functions.columns import all_not_null, fill_null
from cuadre.functions.dates import truncate_to_month, whole_years
from cuadre.functions.money import percent_of, total, whole
from cuadre.operators.bands import with_bands
from cuadre.sources.code_lists import CodeLookups
from cuadre.sources.inputs import Inputs
from cuadre.sources.warehouse import Warehouse


def with_tenure_bonus(workers: DataFrame, codes: CodeLookups) -> DataFrame:
    """Add a ``tenure_bonus`` column for each worker and ``pay_month``.

    Tenure is measured on the first of the month. The highest percentage among the matching bands
    valid on that date applies.
    """
    with_tenure = workers.withColumn("tenure", whole_years("fecing", col("pay_month")))
    max_percent = fill_null(array_max("bands.band_percent"), 0)
    return (
        with_bands(
            with_tenure, codes.bands("tramo_antiguedad"), "tenure", valid_on="pay_month"
        )
        .withColumn("tenure_bonus", whole(percent_of("sueldo", max_percent)))
        .drop("tenure", "bands")
    )


def compute_seller_pay(
    invoices: DataFrame, staff: DataFrame, codes: CodeLookups
) -> DataFrame:
    """Compute salary, commission and tenure bonus for each seller and month with invoices."""
    monthly_sales = (
        invoices.filter(all_not_null("numrut_t", "fecha"))
        .groupBy(
            col("numrut_t").alias("numrut"),
            truncate_to_month("fecha").alias("pay_month"),
        )
        .agg(total("neto").alias("net_sales"))
    )
    return (
        with_tenure_bonus(monthly_sales.join(staff, "numrut"), codes)
        .select(
            "numrut",
            "pay_month",
            "net_sales",
            col("sueldo").cast("bigint").alias("base_pay"),
            whole(col("net_sales") * fill_null("comision", 0)).alias("commission"),
            "tenure_bonus",
        )
        .withColumn(
            "total_pay", col("base_pay") + col("commission") + col("tenure_bonus")
        )
    )


def seller_monthly_pay(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish each seller's monthly pay: salary, commission and tenure bonus."""
    inputs = Inputs(spark, data_dir)
    pay = compute_seller_pay(inputs.invoices, inputs.staff, inputs.codes)
    return Warehouse(spark, output_dir).table("seller_monthly_pay").publish(pay)

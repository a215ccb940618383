"""Rents and occupancy by property type."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, try_divide, when

from cuadre.defaults import RUN_DATE
from cuadre.execution import run_concurrently
from cuadre.functions.dates import is_open_after
from cuadre.functions.display import pesos
from cuadre.functions.money import precise_divide, whole, rounded_mean
from cuadre.operators.numbering import add_sequence_column
from cuadre.sources.code_lists import CodeLookups
from cuadre.sources.inputs import Inputs
from cuadre.sources.warehouse import Warehouse

# Mean rent per square metre: the reporting threshold and the inclusive mid-price bounds.
REPORTED_ABOVE = 1_000
MID_PRICE_FROM = 5_000
MID_PRICE_UP_TO = 10_000


def is_let(as_of: date) -> Column:
    """Return whether a lease is active on ``as_of`` (start date inclusive, end date exclusive)."""
    return (col("fecini_arriendo") <= as_of) & is_open_after("fecter_arriendo", as_of)


def _property_types(codes: CodeLookups) -> DataFrame:
    return codes.lookup("tipo_propiedad", "type_id", name="type_name")


def compute_mean_rents(properties: DataFrame, codes: CodeLookups) -> DataFrame:
    """Compute mean rent and area by property type, sorted by rent per square metre descending.

    Rent per square metre is the mean of the per-property ratios, excluding null or zero areas.
    """
    # The ratios have 22 decimal places. Round their mean to 15 to remove the residual error, so a
    # mean exactly on a class boundary or a rounding midpoint is classified and rounded correctly.
    ratio = try_divide(col("valor_arriendo").cast("decimal(26,16)"), "superficie")
    rent_per_m2 = col("per_m2")
    price_class = (
        when(rent_per_m2 < MID_PRICE_FROM, "Económico")
        .when(rent_per_m2 <= MID_PRICE_UP_TO, "Medio")
        .otherwise("Alto")
    )
    return (
        properties.groupBy(col("id_tipo_propiedad").alias("type_id"))
        .agg(
            count("*").alias("properties"),
            rounded_mean("valor_arriendo").alias("mean_rent"),
            precise_divide(F.sum("superficie"), count("superficie")).alias("mean_area"),
            F.round(avg(ratio), 15).alias("per_m2"),
        )
        .filter(rent_per_m2 > REPORTED_ABOVE)
        .join(_property_types(codes), "type_id")
        .orderBy(rent_per_m2.desc(), "type_id")
        .select(
            "type_id",
            "type_name",
            "properties",
            pesos("mean_rent").alias("mean_rent"),
            col("mean_area").cast("decimal(7,2)"),
            pesos(whole(rent_per_m2)).alias("rent_per_m2"),
            price_class.alias("price_class"),
        )
    )


def rent_by_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare property types by mean rent, area and rent per square metre."""
    inputs = Inputs(spark, data_dir)
    return compute_mean_rents(inputs.properties, inputs.codes)


def list_let_properties(
    properties: DataFrame, codes: CodeLookups, run_date: date
) -> DataFrame:
    """Return leased properties whose type is in the lookup table, numbered in property ID order."""
    leased_properties = (
        properties.filter(is_let(run_date))
        .join(_property_types(codes), col("id_tipo_propiedad") == col("type_id"))
        .select(
            "type_id",
            "type_name",
            "nro_propiedad",
            "direccion_propiedad",
            "valor_arriendo",
            "fecini_arriendo",
            "fecter_arriendo",
            lit(run_date).alias("run_date"),
        )
    )
    return add_sequence_column(leased_properties, "line_no", ["nro_propiedad"])


def count_occupancy(
    properties: DataFrame, codes: CodeLookups, run_date: date
) -> DataFrame:
    """Count leased and vacant properties for every type in the lookup table, numbered by type."""
    counts = properties.groupBy(col("id_tipo_propiedad").alias("type_id")).agg(
        count("*").alias("properties"),
        count_if(is_let(run_date)).alias("properties_let"),
    )
    return (
        codes.lines("tipo_propiedad", "type_id", "type_name")
        .join(counts, "type_id", "left")
        .fillna(0, ["properties", "properties_let"])
        .select(
            "line_no",
            "type_id",
            "type_name",
            "properties",
            "properties_let",
            (col("properties") - col("properties_let")).alias("properties_vacant"),
            lit(run_date).alias("run_date"),
        )
    )


def rental_occupancy(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the leased properties and an occupancy summary by type, and return the summary."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    properties = inputs.properties
    codes = inputs.codes

    def publish_details() -> None:
        warehouse.table("let_properties").publish(
            list_let_properties(properties, codes, run_date)
        )

    def publish_summary() -> DataFrame:
        summary = count_occupancy(properties, codes, run_date)
        return warehouse.table("rental_occupancy").publish(summary)

    _, published_summary = run_concurrently(spark, [publish_details, publish_summary])
    return published_summary

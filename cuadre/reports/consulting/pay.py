"""Professionals' pay statements and allowances."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, isnotnull

from cuadre.functions.columns import decode, fill_null
from cuadre.functions.dates import truncate_to_month
from cuadre.functions.display import plain_rut
from cuadre.functions.money import percent_of, total, whole
from cuadre.functions.text import full_name
from cuadre.operators.bands import join_bands
from cuadre.sources.code_lists import CodeLookups
from cuadre.sources.inputs import Inputs
from cuadre.sources.warehouse import Warehouse

# Monthly travel allowance by contract type. Other types get none.
TRAVEL_ALLOWANCES = {1: 150_000, 2: 120_000, 3: 60_000, 4: 50_000}

STATEMENT_COLUMNS = """
    rut string, name string, profession string, health_plan string, salary bigint,
    commission_rate decimal(6,2), commission bigint, band_fee bigint, allowance bigint,
    total_pay bigint
"""


def itemise_pay(staff: DataFrame, codes: CodeLookups) -> DataFrame:
    """Return a pay breakdown with one row per professional and matching salary band.

    The total sums the unrounded components, so it can differ by a peso from the sum of the rounded
    columns.
    """
    professionals = staff.join(
        codes.lookup("profesion", "cod_profesion", name="profession"), "cod_profesion"
    ).join(codes.lookup("isapre", "cod_isapre", name="health_plan"), "cod_isapre")
    salary = col("sueldo")
    commission_rate = fill_null("comision", 0).cast("decimal(6,2)")
    commission = salary * commission_rate
    band_fee = fill_null(percent_of(salary, "band_percent"), 0)
    allowance = decode("cod_tpcontrato", TRAVEL_ALLOWANCES, 0)
    return join_bands(professionals, codes.bands("rango_sueldo"), "sueldo").select(
        plain_rut("numrut", "dvrut").alias("rut"),
        full_name("nombre", "appaterno", "apmaterno").alias("name"),
        "profession",
        "health_plan",
        salary.cast("bigint").alias("salary"),
        commission_rate.alias("commission_rate"),
        whole(commission).alias("commission"),
        whole(band_fee).alias("band_fee"),
        allowance.cast("bigint").alias("allowance"),
        whole(salary + commission + band_fee + allowance).alias("total_pay"),
    )


def professional_pay_statement(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the professionals' pay statement, failing if any value is null."""
    warehouse = Warehouse(spark, output_dir)
    staff, codes = warehouse.views.read_inputs(
        Inputs(spark, data_dir), "trabajador", "catalogo"
    )
    itemised_pay = itemise_pay(staff, CodeLookups(codes))
    table = warehouse.catalog_table("professional_pay_statement")
    statement = table.rebuild(STATEMENT_COLUMNS, itemised_pay, required=True)
    warehouse.views.publish_table("professional_pay_statement", table)
    return statement.orderBy(
        "profession", desc("salary"), "commission_rate", "rut", "total_pay"
    )


def compute_allowances(
    engagements: DataFrame, staff: DataFrame, codes: CodeLookups
) -> DataFrame:
    """Compute fees and percentage-based allowances per professional and engagement end month."""

    def compute_allowance(percent_column: str) -> Column:
        return fill_null(whole(percent_of("fees", percent_column)), 0).alias(
            percent_column
        )

    monthly_fees = (
        engagements.filter(isnotnull("fin_asesoria"))
        .groupBy(truncate_to_month("fin_asesoria").alias("pay_month"), "id_profesional")
        .agg(count("*").alias("jobs"), total("honorario").alias("fees"))
    )
    contract_types = codes.lookup(
        "tipo_contrato", "cod_tpcontrato", percent="contract_allowance"
    )
    professions = codes.lookup(
        "profesion", "cod_profesion", percent="profession_allowance"
    )
    return (
        monthly_fees.join(staff, "id_profesional")
        .join(contract_types, "cod_tpcontrato", "left")
        .join(professions, "cod_profesion", "left")
        .select(
            *monthly_fees.columns,
            compute_allowance("contract_allowance"),
            compute_allowance("profession_allowance"),
        )
        .withColumn(
            "total_allowances", col("contract_allowance") + col("profession_allowance")
        )
    )


def monthly_allowances(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish professionals' fees and contract and profession allowances, partitioned by month."""
    inputs = Inputs(spark, data_dir)
    allowances = compute_allowances(inputs.engagements, inputs.staff, inputs.codes)
    table = Warehouse(spark, output_dir).partitioned_table(
        "monthly_allowances", "pay_month", allowances.schema.toDDL()
    )
    table.publish(allowances)
    return table.read()

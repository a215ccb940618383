"""Card holders to target in a marketing campaign."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, upper, year

from cuadre.functions.display import day_first, grouped_rut
from cuadre.functions.money import rounded_mean
from cuadre.functions.text import empty_as_null, full_name
from cuadre.sources.code_lists import CodeLookups
from cuadre.sources.inputs import Inputs

# Campaign segment: the customer type is matched exactly, and professions case-insensitively.
TARGET_CUSTOMER_TYPE = "Trabajadores dependientes"
TARGET_PROFESSIONS = ("CONTADOR", "VENDEDOR")


def select_recent_customers(people: DataFrame, codes: CodeLookups) -> DataFrame:
    """Return target customers who enrolled after the mean enrolment year of all customers."""
    enrolment_year = year("fecha_inscripcion")
    mean_year = people.agg(rounded_mean(enrolment_year)).scalar()
    customer_types = codes.lookup(
        "tipo_cliente", "cod_tipo_cliente", name="customer_type"
    ).filter(col("customer_type") == TARGET_CUSTOMER_TYPE)
    professions = (
        codes.lookup("profesion", "cod_prof_ofic", name="profession")
        .withColumn("profession", upper("profession"))
        .filter(col("profession").isin(*TARGET_PROFESSIONS))
    )
    return (
        people.filter(enrolment_year > mean_year)
        .join(customer_types, "cod_tipo_cliente", "left_semi")
        .join(professions, "cod_prof_ofic")
        .orderBy("numrun")
        .select(
            grouped_rut("numrun", "dvrun").alias("rut"),
            full_name("pnombre", "snombre", "appaterno", "apmaterno").alias("name"),
            "profession",
            day_first("fecha_inscripcion").alias("enrolled"),
            empty_as_null("direccion").alias("address"),
        )
    )


def recent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the employed accountants and salespeople who enrolled more recently than average."""
    inputs = Inputs(spark, data_dir)
    return select_recent_customers(inputs.people, inputs.codes)

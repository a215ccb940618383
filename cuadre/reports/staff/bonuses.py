"""Bonuses for health plan, tenure and education."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    date_format,
    isnotnull,
    upper,
    when,
)

from cuadre.defaults import RUN_DATE
from cuadre.functions.columns import fill_null
from cuadre.functions.dates import is_open_after, whole_years
from cuadre.functions.display import aligned_pesos, aligned_rut
from cuadre.functions.money import percent_of, whole
from cuadre.functions.text import full_name, title_case
from cuadre.reports.staff.tickets import CASHIER
from cuadre.sources.code_lists import CodeLookups
from cuadre.sources.definitions import JOINED, PLAIN_RUT, TITLE_CASE, View
from cuadre.sources.inputs import Inputs
from cuadre.sources.warehouse import Warehouse

# Name of the public health plan, and its members' bonus as a percentage of salary.
PUBLIC_HEALTH_PLAN = "FONASA"
PUBLIC_HEALTH_BONUS = 1
# Maximum junior tenure in years, and the junior and senior bonuses as percentages of salary.
JUNIOR_YEARS = 10
JUNIOR_BONUS = 10
SENIOR_BONUS = 15
# The education raise is for cashiers with at least one and at most this many dependants.
MAX_DEPENDANTS_FOR_RAISE = 2


def count_dependants(people: DataFrame) -> DataFrame:
    return (
        people.filter(isnotnull("numrut_t"))
        .groupBy(col("numrut_t").alias("numrut"))
        .agg(count("*").alias("dependants"))
    )


def compute_bonuses(
    staff: DataFrame,
    history: DataFrame,
    people: DataFrame,
    codes: CodeLookups,
    run_date: date,
) -> DataFrame:
    """Compute health and tenure bonuses, with one row per worker and unexpired marital status.

    Statuses are filtered by end date only, so those starting after ``run_date`` are included.
    """
    marital_statuses = (
        history.filter(is_open_after("fecter_estcivil", run_date))
        .join(codes.lookup("estado_civil", "id_estcivil", name="status"), "id_estcivil")
        .select(
            col("numrut_t").alias("numrut"), upper("status").alias("marital_status")
        )
    )
    health_plans = codes.lookup("isapre", "cod_isapre", name="plan").select(
        "cod_isapre",
        title_case("plan").alias("health_plan"),
        (upper("plan") == PUBLIC_HEALTH_PLAN).alias("is_public"),
    )
    pension_funds = codes.lookup("afp", "cod_afp", name="fund").select(
        "cod_afp", title_case("fund").alias("pension_fund")
    )
    tenure = whole_years("fecing", run_date)
    health_percent = when(col("is_public"), PUBLIC_HEALTH_BONUS).otherwise(0)
    tenure_percent = when(tenure <= JUNIOR_YEARS, JUNIOR_BONUS).otherwise(SENIOR_BONUS)
    salary = col("sueldo").cast("bigint")
    return (
        staff.join(marital_statuses, "numrut")
        .join(count_dependants(people), "numrut", "left")
        .join(health_plans, "cod_isapre")
        .join(pension_funds, "cod_afp")
        .orderBy("numrut", "marital_status")
        .select(
            aligned_rut("numrut", "dvrut").alias("rut"),
            full_name("nombre", "appaterno", "apmaterno").alias("name"),
            date_format("fecing", "yyyy").alias("hire_year"),
            tenure.alias("tenure_years"),
            fill_null("dependants", 0).alias("dependants"),
            "health_plan",
            aligned_pesos(salary).alias("salary"),
            aligned_pesos(whole(percent_of(salary, health_percent))).alias(
                "health_bonus"
            ),
            aligned_pesos(whole(percent_of(salary, tenure_percent))).alias(
                "tenure_bonus"
            ),
            "pension_fund",
            "marital_status",
        )
    )


def worker_bonuses(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """List each worker's health and tenure bonuses, dependants and marital status."""
    inputs = Inputs(spark, data_dir)
    return compute_bonuses(
        inputs.staff, inputs.marital_history, inputs.people, inputs.codes, run_date
    )


# Proposed raise for each eligible cashier. This view requires an exact match on the category name.
EDUCATION_RAISES = View(
    "education_raises",
    sql=f"""
        WITH small_families AS (
            SELECT numrut_t FROM {{people}}
            GROUP BY numrut_t HAVING count(*) <= {MAX_DEPENDANTS_FOR_RAISE}
        )
        SELECT
            {{plain_rut}}(numrut, dvrut) AS rut,
            {{title_case}}({{joined}}(worker.nombre, appaterno, apmaterno)) AS name,
            education.nombre AS education,
            porcentaje AS bonus_percent,
            bigint(sueldo) AS salary,
            bigint(round(sueldo * porcentaje * 0.01)) AS raise_amount,
            bigint(round(sueldo + sueldo * porcentaje * 0.01)) AS new_salary
        FROM {{staff}} worker
        LEFT SEMI JOIN {{code_lists}} category
            ON category.tabla = 'categoria' AND category.codigo = id_categoria
            AND category.nombre = '{CASHIER}'
        LEFT SEMI JOIN small_families ON numrut_t = numrut
        JOIN {{code_lists}} education
            ON education.tabla = 'escolaridad' AND education.codigo = id_escolaridad
    """,
    functions=(JOINED, PLAIN_RUT, TITLE_CASE),
)


def education_raises(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish a view of proposed education raises for cashiers with one or two dependants."""
    views = Warehouse(spark, output_dir).views
    views.publish(EDUCATION_RAISES, Inputs(spark, data_dir))
    raises = views.read(EDUCATION_RAISES.name)
    return raises.orderBy(asc_nulls_last("bonus_percent"), "name", "rut")

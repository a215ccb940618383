"""Clustered copies of the large tables, optimised for report filters and joins."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, year

from cuadre.execution import run_concurrently
from cuadre.functions.dates import truncate_to_month
from cuadre.functions.money import total
from cuadre.operators.layout import range_partition_and_sort
from cuadre.operators.skew import join_dimension
from cuadre.reports.library.fines import is_returned_late
from cuadre.sources.inputs import Inputs
from cuadre.sources.warehouse import Warehouse


def engagement_control_totals(engagements: DataFrame) -> DataFrame:
    return engagements.groupBy(
        "cod_empresa", year("fin_asesoria").alias("end_year")
    ).agg(
        count("*").alias("jobs"),
        total("honorario").alias("fees"),
        F.min("fin_asesoria").alias("first_end"),
        F.max("fin_asesoria").alias("last_end"),
    )


def cluster_engagements(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write engagements clustered by company and end date, and return the copy's control totals."""
    clustered = range_partition_and_sort(
        Inputs(spark, data_dir).engagements, ["cod_empresa", "fin_asesoria"]
    )
    stored = (
        Warehouse(spark, output_dir).table("engagements_by_company").publish(clustered)
    )
    return engagement_control_totals(stored)


def loan_control_totals(loans: DataFrame, people: DataFrame) -> DataFrame:
    """Return control totals by due month and course, covering every loan record."""
    students = people.select(col("numrun").alias("alumnoid"), "carreraid")
    return (
        join_dimension(loans, students, "alumnoid", "left")
        .groupBy(truncate_to_month("fecha_termino").alias("due_month"), "carreraid")
        .agg(
            count("*").alias("loans"),
            count_if(is_returned_late()).alias("late_loans"),
            count_distinct("libroid").alias("books"),
        )
    )


def cluster_loans(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Cluster loans by date, student and book, and students by course; return control totals.

    A file has only one sort order, so a separate copy is written for each access pattern.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    layouts = {
        "loans_by_due_date": range_partition_and_sort(
            inputs.loans, ["fecha_termino", "fecha_entrega"]
        ),
        "loans_by_student": range_partition_and_sort(inputs.loans, ["alumnoid"]),
        "loans_by_book": range_partition_and_sort(inputs.loans, ["libroid"]),
        "students_by_course": range_partition_and_sort(
            inputs.people, ["carreraid", "numrun"]
        ),
    }
    writes = [
        partial(warehouse.table(name).publish, df) for name, df in layouts.items()
    ]
    stored = dict(zip(layouts, run_concurrently(spark, writes)))
    return loan_control_totals(
        stored["loans_by_due_date"], stored["students_by_course"]
    )

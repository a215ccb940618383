"""Headcount and payroll by branch."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from cuadre.defaults import RUN_DATE
from cuadre.functions.columns import fill_null
from cuadre.functions.dates import whole_years
from cuadre.functions.display import pesos
from cuadre.functions.money import percent_of, precise_divide, whole
from cuadre.sources.code_lists import CodeLookups
from cuadre.sources.inputs import Inputs
from cuadre.sources.warehouse import Warehouse


def compute_mean_salaries(
    staff: DataFrame, codes: CodeLookups, salary_floor: int
) -> DataFrame:
    """Compute the mean salary by category and branch, in descending order.

    Only groups whose unrounded mean exceeds ``salary_floor`` are returned. Branches with the same
    name are grouped together.
    """
    mean_salary = col("mean_salary")
    return (
        staff.withColumnRenamed("id_categoria", "category_id")
        .join(codes.lookup("categoria", "category_id", name="category"), "category_id")
        .join(codes.lookup("sucursal", "id_sucursal", name="branch"), "id_sucursal")
        .groupBy("category_id", "category", "branch")
        .agg(
            count("*").alias("headcount"),
            precise_divide(F.sum("sueldo"), count("sueldo")).alias("mean_salary"),
        )
        .filter(mean_salary > salary_floor)
        .orderBy(mean_salary.desc(), "category_id", "branch")
        .withColumn("mean_salary", pesos(whole(mean_salary)))
        .select("category_id", "category", "headcount", "branch", "mean_salary")
    )


def salary_by_category_branch(
    spark: SparkSession, data_dir: str, *, salary_floor: int = 900_000
) -> DataFrame:
    """Find the staff categories and branches whose mean salary exceeds ``salary_floor``."""
    inputs = Inputs(spark, data_dir)
    return compute_mean_salaries(inputs.staff, inputs.codes, salary_floor)


def count_staff_by_age(
    staff: DataFrame, codes: CodeLookups, run_date: date
) -> DataFrame:
    """Count staff by age group for every branch in the lookup table, numbered in code order.

    Staff with a null birth date count towards the total but neither age group.
    """
    age = whole_years("fecnac", run_date)
    counts = staff.groupBy(col("id_sucursal").alias("branch_id")).agg(
        count("*").alias("employees"),
        count_if(age <= 40).alias("aged_to_40"),
        count_if(age > 40).alias("aged_over_40"),
    )
    headcount_columns = ["employees", "aged_to_40", "aged_over_40"]
    return (
        codes.lines("sucursal", "branch_id", "branch")
        .join(counts, "branch_id", "left")
        .fillna(0, headcount_columns)
        .select("line_no", "branch_id", "branch", *headcount_columns)
    )


def staff_by_branch_age(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish each branch's headcount by age group: up to 40 and over 40."""
    inputs = Inputs(spark, data_dir)
    counts = count_staff_by_age(inputs.staff, inputs.codes, run_date)
    return Warehouse(spark, output_dir).table("staff_by_branch_age").publish(counts)


def deduct_contributions(staff: DataFrame, codes: CodeLookups) -> DataFrame:
    """Compute each worker's pension and health deductions, using 0 where the rate is missing."""

    def compute_deduction(rate_column: str) -> Column:
        return fill_null(whole(percent_of("sueldo", rate_column)), 0).alias(rate_column)

    return (
        staff.join(codes.lookup("afp", "cod_afp", percent="pension"), "cod_afp", "left")
        .join(
            codes.lookup("isapre", "cod_isapre", percent="health"), "cod_isapre", "left"
        )
        .select(
            "numrut",
            "id_sucursal",
            "sueldo",
            compute_deduction("pension"),
            compute_deduction("health"),
        )
    )


def sum_payroll(deductions: DataFrame) -> DataFrame:
    return (
        deductions.groupBy("id_sucursal")
        .agg(
            count("*").alias("employees"),
            F.sum("sueldo").alias("gross_pay"),
            F.sum("pension").alias("pension"),
            F.sum("health").alias("health"),
        )
        .withColumn("net_pay", col("gross_pay") - col("pension") - col("health"))
    )


def branch_payroll_summary(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish each worker's deductions, then branch payroll totals aggregated from that table."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    deductions = deduct_contributions(inputs.staff, inputs.codes)
    published_deductions = warehouse.table("payroll_deductions").publish(deductions)
    return warehouse.table("branch_payroll_summary").publish(
        sum_payroll(published_deductions)
    )

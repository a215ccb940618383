"""Fines for late book returns."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, desc, isnotnull, isnull, lit

from cuadre.defaults import RUN_DATE
from cuadre.functions.columns import all_not_null, fill_null
from cuadre.functions.display import format_pesos
from cuadre.functions.money import percent_of, total, whole
from cuadre.operators.layout import range_partition_and_sort
from cuadre.operators.skew import join_dimension
from cuadre.sources.code_lists import CodeLookups
from cuadre.sources.definitions import (
    JOINED,
    TITLE_CASE,
    SharedFunction,
    View,
    build_year_predicate,
)
from cuadre.sources.inputs import Inputs
from cuadre.sources.warehouse import Warehouse

# Fine per day late, as a percentage of the book's price.
DAILY_FINE = 3


def is_returned_late() -> Column:
    return col("fecha_entrega") > col("fecha_termino")


def late_fine(price: Column, days_late: Column, rebate_percent: Column) -> Column:
    """Compute the fine in whole pesos, applying the rebate before rounding."""
    return whole(
        percent_of(percent_of(price * days_late, DAILY_FINE), 100 - rebate_percent)
    )


def compute_fines(
    late_loans: DataFrame,
    people: DataFrame,
    products: DataFrame,
    codes: CodeLookups,
    *,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Compute fines from ``days_late``, dropping loans with no matching student or book.

    Adds the columns of ``people``, ``price``, ``course`` (null if not in the lookup),
    ``rebate_percent``, ``fine`` and ``net_fine``.
    """
    books = products.select(
        col("codproducto").alias("libroid"),
        col("vunitario").cast("bigint").alias("price"),
    )
    students = people.withColumnRenamed("numrun", "alumnoid")
    courses = codes.lookup(
        "carrera", "carreraid", name="course", percent="rebate_percent"
    )
    sample_source = late_loans if sample_from is None else sample_from
    priced_loans = join_dimension(
        late_loans, books, "libroid", sample_from=sample_source
    )
    price = col("price")
    days_late = col("days_late")
    return (
        join_dimension(priced_loans, students, "alumnoid", sample_from=sample_source)
        .join(courses, "carreraid", "left")
        .withColumn(
            "rebate_percent", fill_null("rebate_percent", 0).cast("decimal(5,2)")
        )
        .withColumn("fine", late_fine(price, days_late, lit(0)))
        .withColumn("net_fine", late_fine(price, days_late, col("rebate_percent")))
    )


# One fine per late-return record due two years before the query year, for students whose course is
# in the lookup. A view cannot sample for hot keys, so it relies on AQE to handle skewed joins.
FINES = View(
    "late_return_fines",
    match=f"""
        SELECT
            prestamoid, libroid, fecha_termino, fecha_entrega, pnombre, appaterno, apmaterno,
            carreraid, datediff(fecha_entrega, fecha_termino) AS days_late
        FROM {{loans}}
        JOIN {{people}} ON numrun = alumnoid
        WHERE {build_year_predicate("fecha_termino", years_back=2)} AND fecha_entrega > fecha_termino
    """,
    sql="""
        SELECT
            prestamoid AS loan_id,
            {title_case}({joined}(pnombre, appaterno, apmaterno)) AS student,
            nombre AS course,
            libroid AS book_id,
            bigint(vunitario) AS price,
            fecha_termino AS due_date,
            fecha_entrega AS return_date,
            days_late,
            {late_fine}(vunitario, days_late, 0) AS fine,
            coalesce(porcentaje, 0.00) AS rebate_percent,
            {late_fine}(vunitario, days_late, coalesce(porcentaje, 0.00)) AS net_fine
        FROM {matched}
        JOIN {products} ON codproducto = libroid
        JOIN {code_lists} ON tabla = 'carrera' AND codigo = carreraid
    """,
    functions=(
        JOINED,
        TITLE_CASE,
        SharedFunction(
            late_fine, "price bigint, days_late int, rebate_percent decimal(5,2)"
        ),
    ),
)


def late_return_fines(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish a view of the fines for books that were due two years ago and returned late."""
    views = Warehouse(spark, output_dir).views
    views.publish(FINES, Inputs(spark, data_dir))
    fines = views.read(FINES.name, run_date)
    return range_partition_and_sort(
        fines, [desc("return_date"), "loan_id", "due_date", "book_id", "student"]
    )


def late_return_fines_display(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the fines view with amounts formatted as pesos for display."""
    fines = late_return_fines(spark, data_dir, run_date=run_date, output_dir=output_dir)
    return fines.withColumns(
        {name: format_pesos(name) for name in ("price", "fine", "net_fine")}
    )


def sum_fines_by_student(
    loans: DataFrame,
    people: DataFrame,
    products: DataFrame,
    codes: CodeLookups,
    run_date: date,
) -> DataFrame:
    """Sum fines per student, deduplicating loans and using their latest due and return dates."""
    valid_loans = loans.filter(all_not_null("alumnoid", "libroid"))
    late_loans = (
        valid_loans.groupBy("prestamoid", "alumnoid", "libroid")
        .agg(
            F.max("fecha_termino").alias("due"),
            F.max("fecha_entrega").alias("returned"),
        )
        .withColumn("days_late", datediff(fill_null("returned", run_date), "due"))
        .filter(col("days_late") > 0)
    )
    students = people.select("numrun", "carreraid")
    priced_books = products.filter(isnotnull("vunitario"))
    return (
        compute_fines(
            late_loans, students, priced_books, codes, sample_from=valid_loans
        )
        .groupBy("alumnoid")
        .agg(
            count("*").alias("late_loans"),
            total("net_fine", where=isnotnull("returned")).alias("returned_fines"),
            total("net_fine", where=isnull("returned")).alias("accruing_fines"),
        )
    )


def student_fine_balance(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Report each student's all-time fines, including those still accruing on unreturned books."""
    inputs = Inputs(spark, data_dir)
    return sum_fines_by_student(
        inputs.loans, inputs.people, inputs.products, inputs.codes, run_date
    )

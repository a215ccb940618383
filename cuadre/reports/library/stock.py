"""Per-book counts of copies on loan and copies available."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_compact,
    array_distinct,
    col,
    concat,
    count,
    date_sub,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    size,
    when,
    year,
)

from cuadre.defaults import RUN_DATE
from cuadre.functions.columns import all_not_null, fill_null
from cuadre.functions.dates import Period, month_start
from cuadre.functions.money import precise_divide, whole
from cuadre.operators.numbering import add_sequence_column
from cuadre.sources.inputs import Inputs
from cuadre.sources.warehouse import Warehouse

# Clerk IDs and lookback in months that select the loans for the stock control report.
AUDITED_CLERKS = (150, 180, 190)
AUDITED_MONTHS_BACK = 24
# critical_stock is "S" when the number of available copies exceeds this threshold.
SPARE_COPIES = 2


def explode_copies(products: DataFrame) -> DataFrame:
    """Explode each book's copy IDs into rows, dropping nulls and keeping duplicates."""
    return products.select(
        col("codproducto").alias("libroid"), explode("ejemplares").alias("ejemplarid")
    ).filter(isnotnull("ejemplarid"))


def count_stock(
    products: DataFrame, loans: DataFrame, month: Period, distinct_copies: bool
) -> DataFrame:
    """Count the copies on loan and the copies available for each book.

    ``total_copies`` counts each entry in the copy array once per matching loan (at least once), so
    a copy lent twice counts twice. With ``distinct_copies`` it counts each physical copy once.
    """
    weight = lit(1) if distinct_copies else col("listed") * fill_null("loans", 1)
    loan_counts = (
        loans.filter(
            col("empleadoid").isin(*AUDITED_CLERKS) & month.contains("fecha_inicio")
        )
        .groupBy("libroid", "ejemplarid")
        .agg(count("*").alias("loans"))
    )
    copy_counts = (
        explode_copies(products)
        .groupBy("libroid", "ejemplarid")
        .agg(count("*").alias("listed"))
        .join(loan_counts, ["libroid", "ejemplarid"], "left")
        .groupBy(col("libroid").alias("codproducto"))
        .agg(F.sum(weight).alias("total_copies"), count("loans").alias("on_loan"))
    )
    available = col("total_copies") - col("on_loan")
    loan_percent = whole(precise_divide(col("on_loan") * 100, "total_copies"))
    return products.join(copy_counts, "codproducto").select(
        col("codproducto").alias("book_id"),
        col("descripcion").alias("title"),
        "total_copies",
        "on_loan",
        available.alias("available"),
        concat(loan_percent.cast("string"), lit("%")).alias("loan_percent"),
        when(available > SPARE_COPIES, "S").otherwise("N").alias("critical_stock"),
    )


def book_stock_control(
    spark: SparkSession,
    data_dir: str,
    *,
    distinct_copies: bool = False,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish book stock, with sequential IDs, for the month two years before the run date."""
    warehouse = Warehouse(spark, output_dir)
    stock = count_stock(
        *warehouse.views.read_inputs(Inputs(spark, data_dir), "producto", "prestamo"),
        Period.months_back(run_date, AUDITED_MONTHS_BACK),
        distinct_copies,
    )
    table = warehouse.catalog_table("book_stock_control")
    table.create_from(stock)
    table.add_column("control_id bigint")
    table.publish(add_sequence_column(table.read(), "control_id", ["book_id"]))
    warehouse.views.publish_table("book_stock_control", table)
    return table.read().select("control_id", *stock.columns).orderBy("book_id")


def build_lending_periods(loans: DataFrame) -> DataFrame:
    """Return one row per loan and copy, with the latest return date, if any, as ``returned``."""
    return (
        loans.filter(all_not_null("libroid", "ejemplarid", "fecha_inicio"))
        .groupBy("prestamoid", "libroid", "ejemplarid", "fecha_inicio")
        .agg(F.max("fecha_entrega").alias("returned"))
    )


def count_copies_on_loan(
    products: DataFrame, loans: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count each book's distinct copies on loan on the first of each month, omitting zero counts.

    A copy is on loan from its start date (inclusive) to its return date (exclusive).
    """
    first_day = lit(month_start(first_month))

    def to_month_index(day: Column) -> Column:
        """Return the zero-based index of the month of ``day``, relative to ``first_month``."""
        return (year(day) - first_month.year) * 12 + F.month(day) - first_month.month

    start_idx = greatest(to_month_index(date_sub("fecha_inicio", 1)) + 1, lit(0))
    end_idx = least(
        to_month_index(date_sub("returned", 1)), to_month_index(lit(last_month))
    )
    copies_on_loan = (
        build_lending_periods(loans)
        .filter(start_idx <= end_idx)
        .select(
            "libroid",
            "ejemplarid",
            explode(sequence(start_idx, end_idx)).alias("check"),
        )
        .distinct()
    )
    copies = (
        products.withColumn("numbers", array_distinct(array_compact("ejemplares")))
        .withColumn("copies", size("numbers").cast("bigint"))
        .select("codproducto", "copies", explode("numbers"))
        .toDF("libroid", "copies", "ejemplarid")
    )
    return (
        copies_on_loan.join(copies, ["libroid", "ejemplarid"])
        .groupBy("libroid", "check", "copies")
        .agg(count("*").alias("copies_out"))
        .select(
            col("libroid").alias("book_id"),
            add_months(first_day, col("check")).alias("check_day"),
            "copies",
            "copies_out",
            (col("copies") - col("copies_out")).alias("on_shelf"),
        )
    )


def book_stock_history(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: date = date(2022, 1, 1),
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Report how many copies of each book were on loan at the start of every month."""
    inputs = Inputs(spark, data_dir)
    return count_copies_on_loan(inputs.products, inputs.loans, first_month, run_date)

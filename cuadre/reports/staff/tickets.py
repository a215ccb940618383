"""Ticket sales and ticket bonus reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, isnotnull, upper, when

from cuadre.defaults import RUN_DATE
from cuadre.functions.columns import fill_null
from cuadre.functions.dates import whole_years
from cuadre.functions.display import aligned_pesos, aligned_rut, plain_rut, format_pesos
from cuadre.functions.money import percent_of, raised_by, total, whole
from cuadre.functions.text import empty_as_null, full_name, joined, title_case
from cuadre.operators.bands import join_bands
from cuadre.operators.numbering import add_sequence_column
from cuadre.operators.skew import join_dimension
from cuadre.sources.catalog import register_temp_view
from cuadre.sources.code_lists import CodeLookups
from cuadre.sources.inputs import Inputs
from cuadre.sources.warehouse import Warehouse

# Staff category name for cashiers, and the sales threshold above which a cashier is reported.
CASHIER, REPORTED_SALES = "CAJERO", 50_000
# Bonus tiers: above each threshold, the seller earns this percentage of the full ticket amount.
LOW_BONUS_ABOVE, LOW_BONUS = 50_000, 5
HIGH_BONUS_ABOVE, HIGH_BONUS = 100_000, 7
# Statement eligibility: health plan deduction above this percentage, and age below this limit.
HEALTH_DEDUCTION_ABOVE, AGE_BELOW = 4, 50
# Placeholder for a missing ticket or address.
NO_INFO = "No hay info"

STATEMENT_COLUMNS = """
    num bigint, rut string, name string, salary bigint, ticket string, address string,
    health_plan string, amount bigint, bonus bigint, pay_with_bonus bigint, pay_with_tenure bigint
"""


def cashier_categories(codes: CodeLookups) -> DataFrame:
    """Return the staff categories whose name matches ``CASHIER``, ignoring case."""
    return (
        codes.lookup("categoria", "id_categoria", name="worker_type")
        .withColumn("worker_type", upper("worker_type"))
        .filter(col("worker_type") == CASHIER)
    )


def ticket_bonus(amount: Column) -> Column:
    """Compute the seller's bonus for one ticket, or 0 if the amount is null."""
    return (
        when(amount > HIGH_BONUS_ABOVE, whole(percent_of(amount, HIGH_BONUS)))
        .when(amount > LOW_BONUS_ABOVE, whole(percent_of(amount, LOW_BONUS)))
        .otherwise(0)
    )


def sales_by_seller(tickets: DataFrame) -> DataFrame:
    """Aggregate ticket totals per seller from a batch or streaming DataFrame."""
    return (
        tickets.filter(isnotnull("numrut_t"))
        .groupBy(col("numrut_t").alias("numrut"))
        .agg(
            count("*").alias("tickets"),
            total("total").alias("sold"),
            total("valor_comision").alias("commission"),
            total(ticket_bonus(col("total"))).alias("bonus"),
        )
    )


def list_cashier_sales(
    tickets: DataFrame, staff: DataFrame, codes: CodeLookups
) -> DataFrame:
    """List cashiers with a known city and sales above the threshold, highest sales first."""
    cashiers = staff.join(cashier_categories(codes), "id_categoria")
    return (
        sales_by_seller(tickets)
        .filter(col("sold") > REPORTED_SALES)
        .join(cashiers, "numrut")
        .join(codes.lookup("comuna", "id_ciudad", name="city"), "id_ciudad")
        .orderBy(desc("sold"), "numrut")
        .select(
            aligned_rut("numrut", "dvrut").alias("rut"),
            full_name("nombre", "appaterno").alias("name"),
            "tickets",
            aligned_pesos("sold").alias("sold"),
            aligned_pesos("commission").alias("commission"),
            "worker_type",
            upper("city").alias("city"),
        )
    )


def cashier_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ticket count, sales and commission for cashiers above the sales threshold."""
    inputs = Inputs(spark, data_dir)
    return list_cashier_sales(inputs.tickets, inputs.staff, inputs.codes)


def _select_eligible_workers(
    staff: DataFrame, codes: CodeLookups, run_date: date
) -> DataFrame:
    eligible_plans = codes.lookup("isapre", "cod_isapre", percent="deduction").filter(
        col("deduction") > HEALTH_DEDUCTION_ABOVE
    )
    return (
        staff.filter(whole_years("fecnac", run_date) < AGE_BELOW)
        .join(eligible_plans, "cod_isapre", "left_semi")
        .select(
            "numrut",
            "dvrut",
            joined("nombre", "appaterno", "apmaterno").alias("name"),
            col("sueldo").cast("bigint").alias("salary"),
            "direccion",
            "cod_isapre",
            whole_years("fecing", run_date).alias("tenure"),
        )
    )


def _left_join_tickets(workers: DataFrame, tickets: DataFrame) -> DataFrame:
    """Left join workers to their tickets, spreading skewed seller keys across tasks.

    Adding a null ticket row for each worker without sales lets this run as an inner join with
    tickets as the fact table.
    """
    sales = tickets.select(col("numrut_t").alias("numrut"), "folio", "total")
    unmatched = workers.select("numrut").join(
        sales.select("numrut").distinct(), "numrut", "left_anti"
    )
    padded_sales = sales.unionByName(unmatched, allowMissingColumns=True)
    return join_dimension(padded_sales, workers, "numrut", sample_from=sales)


def simulate_bonuses(
    staff: DataFrame, tickets: DataFrame, codes: CodeLookups, run_date: date
) -> DataFrame:
    """Return one row per eligible worker, ticket and tenure band.

    Rows are numbered 100, 110, ... in arbitrary order. Workers with no tickets or no matching
    band are still included.
    """
    sales = _left_join_tickets(
        _select_eligible_workers(staff, codes, run_date), tickets
    )
    banded = join_bands(sales, codes.bands("bono_antiguedad"), "tenure", "left")
    bonus = ticket_bonus(col("total"))
    return (
        add_sequence_column(
            banded.select(*sales.columns, "band_percent"), "num", [], start=100, step=10
        )
        .join(codes.lookup("isapre", "cod_isapre", name="health_plan"), "cod_isapre")
        .select(
            "num",
            plain_rut("numrut", "dvrut").alias("rut"),
            title_case("name").alias("name"),
            "salary",
            fill_null(col("folio").cast("string"), NO_INFO).alias("ticket"),
            fill_null(empty_as_null("direccion"), NO_INFO).alias("address"),
            "health_plan",
            fill_null("total", 0).cast("bigint").alias("amount"),
            bonus.alias("bonus"),
            (col("salary") + bonus).alias("pay_with_bonus"),
            raised_by("salary", fill_null("band_percent", 0)).alias("pay_with_tenure"),
        )
    )


def ticket_bonus_statement(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild the statement that compares pay under the ticket bonus and under the tenure bonus."""
    inputs = Inputs(spark, data_dir)
    bonuses = simulate_bonuses(
        register_temp_view("staff", inputs.staff),
        register_temp_view("tickets", inputs.tickets),
        CodeLookups(register_temp_view("code_lists", inputs.table("catalogo"))),
        run_date,
    )
    table = Warehouse(spark, output_dir).catalog_table("ticket_bonus_statement")
    statement = table.rebuild(STATEMENT_COLUMNS, bonuses)
    return statement.orderBy(desc("amount"), "name", "rut", "ticket", "pay_with_tenure")


def ticket_bonus_display(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild the bonus statement and return it with amounts formatted as pesos for display."""
    statement = ticket_bonus_statement(
        spark, data_dir, run_date=run_date, output_dir=output_dir
    )
    amount_columns = ("salary", "amount", "bonus", "pay_with_bonus", "pay_with_tenure")
    return statement.withColumns({name: format_pesos(name) for name in amount_columns})

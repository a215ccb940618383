"""Credit increase candidates and customer credit exposure."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, upper, when

from cuadre.defaults import RUN_DATE
from cuadre.functions.dates import Period, whole_years
from cuadre.functions.display import aligned_pesos, grouped_rut
from cuadre.operators.layout import range_partition_and_sort
from cuadre.operators.skew import join_dimension
from cuadre.reports.retail.invoices import filter_unpaid
from cuadre.sources.code_lists import CodeLookups
from cuadre.sources.inputs import Inputs
from cuadre.sources.warehouse import Warehouse

CANDIDATE_COLUMNS = "rut string, age int, available_credit string, customer_type string"


def select_increase_candidates(
    cards: DataFrame, people: DataFrame, codes: CodeLookups, run_date: date
) -> DataFrame:
    """Return cards whose available purchase credit is at least the maximum for last year's new cards.

    The threshold ignores cards with unknown holders. If no card sets it, the result is empty.
    """
    threshold = (
        cards.filter(Period.year(run_date.year - 1).contains("fecha_solic_tarjeta"))
        .groupBy("numrun")
        .agg(F.max("cupo_disp_compra").alias("available"))
        .join(people, "numrun", "left_semi")
        .agg(F.max("available"))
        .scalar()
    )
    eligible_cards = cards.filter(col("cupo_disp_compra") >= threshold)
    holders = people.select("numrun", "dvrun", "fecha_nacimiento", "cod_tipo_cliente")
    customer_types = codes.lookup(
        "tipo_cliente", "cod_tipo_cliente", name="customer_type"
    )
    return (
        join_dimension(eligible_cards, holders, "numrun", sample_from=cards)
        .join(customer_types, "cod_tipo_cliente")
        .select(
            grouped_rut("numrun", "dvrun").alias("rut"),
            whole_years("fecha_nacimiento", run_date).alias("age"),
            aligned_pesos("cupo_disp_compra").alias("available_credit"),
            upper("customer_type").alias("customer_type"),
        )
    )


def credit_increase_candidates(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output_dir: str | None = None
) -> DataFrame:
    """Rebuild the table of cards that qualify for more credit, youngest holder first."""
    inputs = Inputs(spark, data_dir)
    candidates = select_increase_candidates(
        inputs.cards, inputs.people, inputs.codes, run_date
    )
    table = Warehouse(spark, output_dir).catalog_table("credit_increase_candidates")
    stored = table.rebuild(CANDIDATE_COLUMNS, candidates)
    return range_partition_and_sort(
        stored, [asc_nulls_last("age"), "rut", "available_credit"]
    )


def compute_total_exposure(
    people: DataFrame, cards: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Compute each person's debt, pre-aggregating cards and invoices to avoid join fan-out."""
    purchase_debt = col("cupo_compra") - col("cupo_disp_compra")
    advance_debt = col("cupo_super_avance") - col("cupo_disp_sp_avance")
    card_totals = cards.groupBy("numrun").agg(
        count("*").alias("cards"),
        F.sum(purchase_debt + advance_debt).alias("card_debt"),
    )
    invoice_totals = (
        filter_unpaid(invoices)
        .groupBy(col("numrun_cli").alias("numrun"))
        .agg(count("*").alias("open_invoices"), F.sum("total").alias("invoice_debt"))
    )
    debt_columns = ["cards", "card_debt", "open_invoices", "invoice_debt"]
    exposure = col("card_debt") + col("invoice_debt")
    credit_limit = col("credito")
    return (
        people.select("numrun", "credito")
        .join(card_totals, "numrun", "left")
        .join(invoice_totals, "numrun", "left")
        .fillna(0, debt_columns)
        .select(
            "numrun",
            *debt_columns,
            exposure.alias("exposure"),
            when(credit_limit > 0, exposure / credit_limit).alias("credit_use"),
        )
    )


def customer_credit_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each person's card debt and unpaid invoices with their credit limit."""
    inputs = Inputs(spark, data_dir)
    return compute_total_exposure(inputs.people, inputs.cards, inputs.invoices)

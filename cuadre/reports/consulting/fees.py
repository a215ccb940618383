"""Monthly fee summaries per professional and per company."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    date_from_unix_date,
    isnotnull,
    lit,
    unix_date,
)

from cuadre.defaults import RUN_DATE
from cuadre.functions.dates import Period, truncate_to_month
from cuadre.operators.skew import join_dimension
from cuadre.reports.consulting.engagements import (
    fee_aggregates,
    format_name_surnames_first,
)
from cuadre.sources.code_lists import CodeLookups
from cuadre.sources.inputs import Inputs
from cuadre.sources.partitions import PartitionedTable
from cuadre.sources.warehouse import Warehouse

SUMMARY_COLUMNS = """
    id_profesional bigint, name string, profession string, district string, jobs bigint,
    total_fees bigint, mean_fee bigint, min_fee bigint, max_fee bigint
"""


def summary_month(run_date: date) -> Period:
    """Return the reporting month for the professional fee summary: April of last year."""
    return Period.month(run_date.year - 1, 4)


def summarise_professional_fees(
    engagements: DataFrame,
    staff: DataFrame,
    companies: DataFrame,
    codes: CodeLookups,
    month: Period,
) -> DataFrame:
    """Aggregate fees per professional for engagements at known companies ending in ``month``."""
    month_engagements = engagements.filter(month.contains("fin_asesoria"))
    fee_stats = (
        join_dimension(
            month_engagements,
            companies.select("cod_empresa"),
            "cod_empresa",
            "left_semi",
        )
        .groupBy("id_profesional")
        .agg(count("*").alias("jobs"), *fee_aggregates())
    )
    metric_columns = fee_stats.drop("id_profesional").columns
    return (
        fee_stats.join(staff, "id_profesional")
        .join(
            codes.lookup("profesion", "cod_profesion", name="profession"),
            "cod_profesion",
        )
        .join(codes.lookup("comuna", "id_ciudad", name="district"), "id_ciudad", "left")
        .select(
            "id_profesional",
            format_name_surnames_first(),
            "profession",
            "district",
            *metric_columns,
        )
    )


def monthly_fee_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild the table of each professional's fee statistics for April of last year."""
    inputs = Inputs(spark, data_dir)
    summary = summarise_professional_fees(
        inputs.engagements,
        inputs.staff,
        inputs.companies,
        inputs.codes,
        summary_month(run_date),
    )
    table = Warehouse(spark, output_dir).catalog_table("monthly_fee_summary")
    return table.rebuild(SUMMARY_COLUMNS, summary).orderBy("id_profesional")


def summarise_company_fees(engagements: DataFrame) -> DataFrame:
    """Aggregate fees by company and engagement end month."""
    return (
        engagements.filter(isnotnull("fin_asesoria"))
        .groupBy(truncate_to_month("fin_asesoria").alias("fee_month"), "cod_empresa")
        .agg(
            count("*").alias("jobs"),
            count_distinct("id_profesional").alias("professionals"),
            *fee_aggregates(),
        )
    )


def refresh_company_fees(
    summary_table: PartitionedTable, engagements: DataFrame, new_engagements: DataFrame
) -> None:
    """Overwrite the partitions for the months in which ``new_engagements`` end.

    ``engagements`` must already include the new rows. Distinct counts are not additive, so each
    affected month is fully recomputed. This also makes the refresh idempotent.
    """
    # Collect months as epoch days: PySpark cannot collect a mistyped date such as the year 24.
    month = unix_date(truncate_to_month("fin_asesoria"))
    affected_months = new_engagements.agg(collect_set(month)).first()[0]
    if affected_months:
        # A lower bound on the raw column can be pushed down to skip files with only older rows.
        is_recent = col("fin_asesoria") >= date_from_unix_date(
            lit(min(affected_months))
        )
        affected_engagements = engagements.filter(
            is_recent & month.isin(affected_months)
        )
        summary_table.replace_partitions(summarise_company_fees(affected_engagements))


def fee_summary_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    new_since: date = date(2025, 6, 1),
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the monthly company fee summary with new engagements.

    The first run builds it from engagements starting before ``new_since``, then adds the rest.
    Later runs process files that are not yet in the manifest, regardless of the dates they contain.
    If a processed file was modified or deleted, its old rows are unknown, so the summary is fully
    rebuilt.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    # List files before reading rows, so a file that arrives in between is reprocessed, not missed.
    files = inputs.files("asesoria")
    engagements = inputs.engagements
    full_summary = summarise_company_fees(engagements)
    summary_table = warehouse.partitioned_table(
        "company_fees", "fee_month", full_summary.schema.toDDL()
    )
    manifest = warehouse.table("company_fees_sources", files.schema.toDDL())

    if not manifest.exists():
        is_new = col("inicio_asesoria") >= new_since
        summary_table.publish(summarise_company_fees(engagements.filter(~is_new)))
        refresh_company_fees(summary_table, engagements, engagements.filter(is_new))
    elif manifest.read().subtract(files).isEmpty():
        new_paths = [row.path for row in files.subtract(manifest.read()).collect()]
        new_engagements = spark.read.schema(engagements.schema).parquet(*new_paths)
        refresh_company_fees(summary_table, engagements, new_engagements)
    else:
        summary_table.publish(full_summary)
    manifest.publish(files)
    return summary_table.read()

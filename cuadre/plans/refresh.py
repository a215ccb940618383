"""Refresh the shared tables that the reports read, logging control totals after each change.

Each stage updates one table and then logs the totals of five reports. Updates are idempotent, and
stages with logged totals are skipped, so the job can be restarted at any point and on any day. A
new refresh starts only when the delivered lines or the year change.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, xxhash64

from cuadre.defaults import RUN_DATE
from cuadre.execution import run_concurrently
from cuadre.functions.money import total
from cuadre.loading import engagements
from cuadre.maintenance import keys, updates
from cuadre.operators.rows import union_all
from cuadre.reports.consulting import companies, salaries
from cuadre.reports.library import fines
from cuadre.reports.staff import bonuses, directory
from cuadre.session import new_session
from cuadre.sources.inputs import DataFolder, Inputs
from cuadre.sources.warehouse import Warehouse

# Maps each input to the warehouse table that replaces it.
SHARED_TABLES = {
    "asesoria": engagements.ENGAGEMENTS,
    "trabajador": salaries.STAFF,
    "prestamo": keys.LOANS,
    "empresa": "companies",
    "persona": "people",
    "producto": updates.PRODUCTS,
    "catalogo": "code_lists",
}
# The column summed for each view's control total.
VIEW_CONTROL_COLUMNS = {
    "advised_company_tiers": "tax_refund",
    "education_raises": "new_salary",
    "late_return_fines": "net_fine",
}
LOG_COLUMNS = "refresh string, stage string, report string, row_count bigint, control_total bigint"


def get_shared_data_folder(data_dir: str, warehouse: Warehouse) -> DataFolder:
    """Return a data folder that points jobs and reports at the shared tables."""
    return DataFolder(
        data_dir, **{name: warehouse.path(t) for name, t in SHARED_TABLES.items()}
    )


def initialise_shared_tables(inputs: Inputs, warehouse: Warehouse) -> None:
    """Create any missing shared tables from their inputs."""

    def create_if_missing(name: str) -> None:
        table = warehouse.table(SHARED_TABLES[name])
        df = inputs.table(name)
        if name == "producto":
            table = updates.get_products_table(warehouse, df)
        elif name == "asesoria":
            table = engagements.get_engagements_table(warehouse)
            df = engagements.add_storage_columns(df)
        if not table.exists():
            table.publish(df)

    run_concurrently(
        warehouse.spark, [partial(create_if_missing, name) for name in SHARED_TABLES]
    )


def compute_report_totals(
    warehouse: Warehouse, shared_dir: DataFolder, run_date: date
) -> DataFrame:
    """Return each report's row count and control total. Views are read by their public names."""
    spark = warehouse.spark
    reports = {
        name: (partial(warehouse.views.read, name, run_date), control_col)
        for name, control_col in VIEW_CONTROL_COLUMNS.items()
    }
    snapshot = partial(
        salaries.fee_salary_snapshot, spark, shared_dir, run_date=run_date
    )
    lookup = partial(
        directory.surname_lookup, spark, shared_dir, output_dir=warehouse.root
    )
    reports |= {
        "fee_salary_snapshot": (snapshot, "salary"),
        "surname_lookup": (lookup, "sueldo"),
    }

    def compute_totals(
        name: str, report: Callable[[], DataFrame], control_col: str
    ) -> DataFrame:
        return report().agg(
            lit(name).alias("report"),
            count("*").alias("row_count"),
            total(control_col).alias("control_total"),
        )

    return union_all(
        run_concurrently(
            spark, [partial(compute_totals, n, *r) for n, r in reports.items()]
        )
    )


def _content_hash(lines: DataFrame) -> str:
    """Hash the content of the delivered lines, independent of file layout and row order."""
    hash_sum = lines.agg(total(xxhash64("*").cast("decimal(38,0)"))).first()[0]
    return f"{int(hash_sum) % 2**64:016x}"


def warehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert engagements, adjust salaries and deduplicate loans; return report totals per stage."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    shared_dir = get_shared_data_folder(data_dir, warehouse)
    root = warehouse.root

    # Existing tables and view definitions are left unchanged.
    initialise_shared_tables(inputs, warehouse)
    for view in (companies.CLIENT_TIERS, bonuses.EDUCATION_RAISES, fines.FINES):
        warehouse.views.publish(view, Inputs(spark, shared_dir))

    stages = {
        "loaded": lambda: None,
        "merged": partial(
            engagements.upsert_engagements, spark, shared_dir, output_dir=root
        ),
        "raised": partial(
            salaries.salary_adjustment,
            spark,
            shared_dir,
            run_date=run_date,
            output_dir=root,
        ),
        "repaired": partial(keys.dedupe_loans, spark, shared_dir, output_dir=root),
    }
    refresh_id = f"{run_date.year}-{_content_hash(inputs.engagement_lines)}"
    log = warehouse.table("refresh_log", LOG_COLUMNS)
    for stage, run_stage in stages.items():
        if not log.includes(label := f"{stage}-{refresh_id}"):
            run_stage()
            # Compute the final totals in a new session, which sees only published state.
            reader = (
                Warehouse(new_session(spark), root)
                if stage == "repaired"
                else warehouse
            )
            metadata_cols = lit(refresh_id).alias("refresh"), lit(stage).alias("stage")
            log.append(
                compute_report_totals(reader, shared_dir, run_date).select(
                    *metadata_cols, "*"
                ),
                change=label,
            )
    return log.read().filter(col("refresh") == refresh_id).drop("refresh")

"""The consultancy's yearly close: its reports and the salary update, as one restartable job.

Each stage publishes one table with a change label. Progress is tracked only in those tables, so
there is no separate checkpoint to get out of sync. After a failure, a stage has either committed
and is skipped on restart, or has left no visible output and is rerun.
"""

from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cuadre.defaults import RUN_DATE
from cuadre.parameters import require
from cuadre.reports.consulting import fees, salaries, sectors
from cuadre.sources.inputs import Inputs
from cuadre.sources.warehouse import Warehouse

BEFORE = "salaries_before"
AFTER = "salaries_after"


class Stage(NamedTuple):
    table: str
    change: str
    run: Callable[[], object]


def build_close_stages(
    inputs: Inputs, warehouse: Warehouse, run_date: date
) -> list[Stage]:
    """Build the ordered stages, labelled by review month so a run on a later day can resume them."""
    engagements = inputs.engagements
    companies = inputs.companies
    codes = inputs.codes
    review_month = salaries.review_month(run_date)
    summary_month = fees.summary_month(run_date)
    staff_table = warehouse.table(salaries.STAFF)
    label = close_label(run_date)

    def build_report_stage(table_name: str, compute: Callable[[], DataFrame]) -> Stage:
        table = warehouse.table(table_name)
        return Stage(
            table_name, label, lambda: table.publish(compute(), changes=[label])
        )

    def get_staff() -> DataFrame:
        return salaries.get_staff_before_raise(staff_table, inputs.staff, review_month)

    def build_cross_sector_report() -> DataFrame:
        return sectors.find_cross_sector_professionals(
            engagements, get_staff(), companies, codes, run_date
        )

    def build_fee_summary() -> DataFrame:
        return fees.summarise_professional_fees(
            engagements, get_staff(), companies, codes, summary_month
        )

    def snapshot_before_raise() -> DataFrame:
        return salaries.snapshot_salaries(get_staff(), engagements, review_month)

    def apply_raises() -> None:
        raises = salaries.compute_earned_raises(engagements, [review_month])
        salaries.adjust_salaries(staff_table, inputs.staff, engagements, raises)

    def snapshot_after_raise() -> DataFrame:
        updated_staff = salaries.get_staff_after_raise(
            staff_table, inputs.staff, engagements, review_month
        )
        return salaries.snapshot_salaries(updated_staff, engagements, review_month)

    return [
        build_report_stage("cross_sector_professionals", build_cross_sector_report),
        build_report_stage("monthly_fee_summary", build_fee_summary),
        build_report_stage(BEFORE, snapshot_before_raise),
        Stage(salaries.STAFF, salaries.raise_label(review_month), apply_raises),
        build_report_stage(AFTER, snapshot_after_raise),
    ]


def close_label(run_date: date) -> str:
    return f"close-{salaries.review_month(run_date).start:%Y-%m}"


def run_stages(
    stages: Sequence[Stage], warehouse: Warehouse, *, stop_after: str | None = None
) -> list[str]:
    """Run pending stages up to and including ``stop_after``, and return the table names written."""
    if stop_after is not None:
        tables = [stage.table for stage in stages]
        require(
            stop_after in tables, f"unknown stage {stop_after!r}; choose from {tables}"
        )
        stages = stages[: tables.index(stop_after) + 1]
    written_tables = []
    for stage in stages:
        if not warehouse.table(stage.table).includes(stage.change):
            stage.run()
            written_tables.append(stage.table)
    return written_tables


def compare_snapshots(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    new_salaries = after_df.select("numrut", col("salary").alias("salary_after"))
    return before_df.join(new_salaries, "numrut").select(
        "id_profesional",
        "march_fees",
        col("salary").alias("salary_before"),
        "salary_after",
    )


def consulting_close(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    restart_after: str | None = salaries.STAFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Run or resume the close, and return the salaries from before and after it.

    The job stops after the stage ``restart_after`` and restarts from the stored tables alone, so
    the crash recovery path is exercised on every run.
    """
    inputs, warehouse = Inputs(spark, data_dir), Warehouse(spark, output_dir)
    if restart_after is not None:
        run_stages(
            build_close_stages(inputs, warehouse, run_date),
            warehouse,
            stop_after=restart_after,
        )
        warehouse = Warehouse(spark, warehouse.root)
    run_stages(build_close_stages(inputs, warehouse, run_date), warehouse)
    label = close_label(run_date)
    return compare_snapshots(
        *[warehouse.table(name).read_as(label) for name in (BEFORE, AFTER)]
    )

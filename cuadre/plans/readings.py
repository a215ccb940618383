"""Query date-dependent views as of several dates to show the reporting year rollover."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from cuadre.defaults import RUN_DATE
from cuadre.functions.money import total
from cuadre.operators.rows import union_all
from cuadre.reports.consulting.companies import CLIENT_TIERS
from cuadre.reports.library.fines import FINES
from cuadre.session import new_session
from cuadre.sources.inputs import Inputs
from cuadre.sources.views import ViewCatalog
from cuadre.sources.warehouse import Warehouse

# For each view: its grouping column, amount column and elapsed time column.
SUMMARIES = {
    CLIENT_TIERS: ("tier", "tax_refund", "age_years"),
    FINES: ("course", "net_fine", "days_late"),
}


def summarise_views_by_day(
    views: ViewCatalog, as_of_dates: Sequence[date]
) -> DataFrame:
    """Aggregate each view by its grouping column, as of each date."""
    return union_all(
        views.read(view.name, as_of_date)
        .groupBy(col(group_col).alias("label"))
        .agg(
            count("*").alias("row_count"),
            total(amount_col).alias("amount"),
            total(elapsed_col).alias("elapsed"),
        )
        .select(
            lit(as_of_date).alias("read_on"), lit(view.name).alias("view_name"), "*"
        )
        for as_of_date in as_of_dates
        for view, (group_col, amount_col, elapsed_col) in SUMMARIES.items()
    )


def views_follow_calendar(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output_dir: str | None = None
) -> DataFrame:
    """Publish the tier and fine views once, and query them across two year boundaries.

    The as-of dates are the last day of the previous year, the first day of the run year, the run
    date and the first day of the next year. The last is queried from a new session, which sees
    only published state.
    """
    warehouse = Warehouse(spark, output_dir)
    year = run_date.year
    for view in SUMMARIES:
        warehouse.views.publish(view, Inputs(spark, data_dir))
    as_of_dates = sorted({date(year - 1, 12, 31), date(year, 1, 1), run_date})
    reopened_warehouse = Warehouse(new_session(spark), warehouse.root)
    outlook = summarise_views_by_day(reopened_warehouse.views, [date(year + 1, 1, 1)])
    reopened_warehouse.table("next_year_outlook").publish(outlook)
    stored_outlook = warehouse.table("next_year_outlook", outlook.schema.toDDL()).read()
    return summarise_views_by_day(warehouse.views, as_of_dates).unionByName(
        stored_outlook
    )

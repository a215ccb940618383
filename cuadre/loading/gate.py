"""Write-audit-publish reloads: a load that fails any quality check never replaces live data."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, col, count, count_if, lit

from cuadre import rules
from cuadre.defaults import RUN_DATE
from cuadre.functions.columns import all_of, fill_null
from cuadre.functions.money import total
from cuadre.operators.constraints import Check
from cuadre.operators.rows import create_local_df
from cuadre.parameters import require
from cuadre.sources.catalog import CatalogTable
from cuadre.sources.inputs import Inputs
from cuadre.sources.warehouse import Warehouse

# Maximum number of digits in a sale's net, tax and total amounts.
AMOUNT_DIGITS = 7

LOG_COLUMNS = """
    attempt int, rule_name string, rows_offered bigint, violations bigint, published boolean,
    live_rows bigint, live_total bigint
"""


class ValidationResult(NamedTuple):
    """Row and violation counts for a reload. Staged rows remain in ``folder`` even if rejected."""

    rows_offered: int
    violations: dict[str, int]
    folder: str

    @property
    def published(self) -> bool:
        return not any(self.violations.values())


def reload_if_valid(
    table: CatalogTable, df: DataFrame, checks: Sequence[Check]
) -> ValidationResult:
    """Overwrite the table with ``df`` only if every row passes all checks.

    Violations are counted during the write, so the input is read once and the published rows are
    exactly those validated. Readers see the previous data until the commit, and after a rejection
    or a crash. A row is counted under every check it fails; a null result passes.
    """
    names = [check.name for check in checks]
    require(len(set(names)) == len(names), f"checks need names of their own: {names}")
    observation = Observation()
    violation_counts = array(*[count_if(~check.holds) for check in checks]).cast(
        "array<bigint>"
    )
    staging_path = table.draft(
        df.observe(
            observation, count("*").alias("rows"), violation_counts.alias("broken")
        )
    )
    metrics = observation.get
    result = ValidationResult(
        metrics["rows"], dict(zip(names, metrics["broken"])), staging_path
    )
    if result.published:
        table.commit(staging_path)
    return result


def build_sales_checks() -> list[Check]:
    return [
        rules.required("fecha", "total", "numrun_cli", "numrut_t"),
        replace(rules.document_status(), name="status"),
        rules.within_digits(AMOUNT_DIGITS, "neto", "iva", "total"),
    ]


def passes_checks(checks: Sequence[Check]) -> Column:
    return all_of(fill_null(check.holds, True) for check in checks)


def gated_reload(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Attempt three reloads of a new sales table and log the validation result of each.

    The inputs are valid sales from prior years, then all sales unfiltered, then all valid sales.
    """
    sales = Inputs(spark, data_dir).sales
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.catalog_table("gated_sales")
    checks = build_sales_checks()
    table.create_from(sales.filter(lit(False)))
    valid_sales = sales.filter(passes_checks(checks))
    reload_inputs = (
        valid_sales.filter(col("fecha") < date(run_date.year, 1, 1)),
        sales,
        valid_sales,
    )

    log_rows = []
    for attempt, df in enumerate(reload_inputs, 1):
        result = reload_if_valid(table, df, checks)
        live_totals = table.read().agg(count("*"), total("total")).first()
        for rule_name, violations in result.violations.items():
            log_rows.append(
                (
                    attempt,
                    rule_name,
                    result.rows_offered,
                    violations,
                    result.published,
                    *live_totals,
                )
            )
    return warehouse.table("gate_log").publish(
        create_local_df(spark, log_rows, LOG_COLUMNS)
    )

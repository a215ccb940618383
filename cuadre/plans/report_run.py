"""Running several reports for one run date, and logging what each produced."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from cuadre.defaults import RUN_DATE
from cuadre.execution import run_concurrently
from cuadre.operators.rows import union_all
from cuadre.parameters import (
    Job,
    ParameterError,
    read_date,
    parse_job_arguments,
    accepts_parameter,
)
from cuadre.reports.cards import credit, holders
from cuadre.reports.consulting import companies, fees, pay, salaries, sectors
from cuadre.reports.library import fines, stock
from cuadre.reports.rental import branches, properties, tenants
from cuadre.reports.retail import customers, invoices, products
from cuadre.reports.staff import bonuses, directory, tickets
from cuadre.sources.inputs import Inputs
from cuadre.sources.warehouse import Warehouse

# The regular reports, and the input tables that each reads.
REPORT_INPUTS: Mapping[Job, Sequence[str]] = {
    tickets.ticket_bonus_statement: ("trabajador", "comprobante", "catalogo"),
    stock.book_stock_control: ("producto", "prestamo"),
    sectors.cross_sector_professionals: (
        "asesoria",
        "trabajador",
        "empresa",
        "catalogo",
    ),
    fees.monthly_fee_summary: ("asesoria", "trabajador", "empresa", "catalogo"),
    salaries.fee_salary_snapshot: ("asesoria", "trabajador"),
    companies.advised_company_tiers: ("asesoria", "empresa"),
    pay.professional_pay_statement: ("trabajador", "catalogo"),
    fines.late_return_fines: ("prestamo", "persona", "producto", "catalogo"),
    credit.credit_increase_candidates: ("tarjeta", "persona", "catalogo"),
    holders.recent_customers: ("persona", "catalogo"),
    bonuses.worker_bonuses: ("trabajador", "est_civil", "persona", "catalogo"),
    bonuses.education_raises: ("trabajador", "persona", "catalogo"),
    tickets.cashier_sales: ("trabajador", "comprobante", "catalogo"),
    directory.worker_directory: ("trabajador", "catalogo"),
    invoices.invoice_analysis: ("comprobante",),
    customers.customer_credit_status: ("persona",),
    products.product_stock_alerts: ("producto",),
    tenants.customer_income_bands: ("persona",),
    branches.salary_by_category_branch: ("trabajador", "catalogo"),
    properties.rent_by_property_type: ("propiedad", "catalogo"),
}
REPORTS = {report.__name__: report for report in REPORT_INPUTS}
# These take an output folder for their definition, and store no rows in it.
VIEWS = (
    companies.advised_company_tiers,
    bonuses.education_raises,
    fines.late_return_fines,
)


def get_reports_by_name(names: Sequence[str]) -> list[Job]:
    if not names:
        raise ParameterError("name at least one report")
    if unknown := sorted(set(names) - set(REPORTS)):
        raise ParameterError(
            f"unknown reports {unknown}; choose from {sorted(REPORTS)}"
        )
    return [REPORTS[name] for name in names]


def run_reports(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = tuple(REPORTS),
    parameters: Mapping[str, object] | None = None,
    *,
    run_date: date | str = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Run reports side by side, store each in the folder of its name, and return the run log.

    Each of ``parameters`` goes to the reports that take it, and may be text. Names, parameters and
    input schemas are all checked before anything is written.
    """
    warehouse = Warehouse(spark, output_dir)
    request = parse_job_arguments(
        get_reports_by_name(names), parameters or {}, run_date, warehouse.root
    )
    Inputs(spark, data_dir).verify(
        sorted({name for job in request for name in REPORT_INPUTS[job]})
    )

    def run(report: Job) -> DataFrame:
        """Store a report, unless it stores itself, and return its line of the log."""
        result = report(spark, data_dir, **request[report])
        if report in VIEWS or not accepts_parameter(report, "output_dir"):
            result = warehouse.table(report.__name__).publish(result)
        return result.agg(
            lit(report.__name__).alias("report"),
            lit(read_date(run_date)).alias("run_date"),
            count("*").alias("row_count"),
        )

    log = run_concurrently(spark, [partial(run, report) for report in request])
    return warehouse.table("run_log").publish(union_all(log))

"""Tune the stored tables for their reports and log the effect on each query.

The same seven reports are run against baseline and tuned tables. Tuning adds

* bucketing, to join loans to students and engagements to companies without a shuffle;
* a copy of the loans optimised for lookups by due date, student and book;
* a copy of the staff optimised for lookups by either surname;
* statistics and histograms, which the cost-based optimiser uses to size and order the other joins.
"""

from collections.abc import Callable
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, min_by, struct

from cuadre.defaults import RUN_DATE
from cuadre.execution import run_concurrently
from cuadre.functions.money import total
from cuadre.operators.rows import create_local_df
from cuadre.reports.consulting.companies import CLIENT_TIERS
from cuadre.reports.library.fines import FINES
from cuadre.reports.staff import directory
from cuadre.reports.staff.tickets import list_cashier_sales
from cuadre.session import new_session
from cuadre.sources import planning
from cuadre.sources.buckets import BucketedTable, estimate_bucket_count
from cuadre.sources.code_lists import CodeLookups
from cuadre.sources.definitions import ALIASES, View, fill_placeholders
from cuadre.sources.inputs import Inputs, filter_tickets
from cuadre.sources.search import get_data_skipping_options, store_for_search
from cuadre.sources.warehouse import Warehouse

SCHEMA = "reporting"
# Maps each input to its warehouse table name.
TABLES = {**ALIASES, "comprobante": "sales"}
# Foreign keys where a single value may account for a large share of the rows.
SKEWED_COLUMNS = ("alumnoid", "libroid", "cod_empresa", "numrun_cli")
LOG_COLUMNS = """
    stage string, report string, row_count bigint, control_total bigint,
    plan string, rows_read bigint, rows_shuffled bigint
"""


class Join(NamedTuple):
    """A fact-to-dimension join to bucket. Reports filter the facts by the column ``dated_by``."""

    facts: str
    reference: str
    dated_by: str
    dimension: str
    key: str

    def tables(self, warehouse: Warehouse) -> tuple[BucketedTable, BucketedTable]:
        return (
            warehouse.bucketed_table(f"bucketed_{self.facts}", self.reference),
            warehouse.bucketed_table(f"bucketed_{self.dimension}", self.key),
        )

    def lay_out(
        self, warehouse: Warehouse, facts: DataFrame, dimension: DataFrame
    ) -> None:
        fact_table, dimension_table = self.tables(warehouse)
        num_buckets = estimate_bucket_count(facts, dimension)
        write_options = get_data_skipping_options(facts.count())
        write_tasks = (
            partial(
                fact_table.publish_skewed,
                facts,
                num_buckets,
                sort_by=[self.dated_by],
                **write_options,
            ),
            partial(dimension_table.publish, dimension, num_buckets),
        )
        run_concurrently(warehouse.spark, write_tasks)


LOANS_TO_STUDENTS = Join("loans", "alumnoid", "fecha_termino", "people", "numrun")
ENGAGEMENTS_TO_COMPANIES = Join(
    "engagements", "cod_empresa", "fin_asesoria", "companies", "cod_empresa"
)


class SearchCriteria(NamedTuple):
    """Filter values for the four lookup queries."""

    second_surname: str
    first_surname: str
    student: int | None
    book: int | None


class BaselineTables:
    """Untuned copies of the inputs, stored as catalog tables in one schema."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse

    def store(self, inputs: Inputs) -> None:
        tables = {
            self.warehouse.catalog_table(name): source
            for source, name in TABLES.items()
        }
        write_tasks = [
            partial(target.create_from, inputs.table(source))
            for target, source in tables.items()
        ]
        run_concurrently(self.warehouse.spark, write_tasks)

    def read(self, name: str) -> DataFrame:
        return self.warehouse.catalog_table(name).read()

    def loans_to_search(self) -> DataFrame:
        return self.read("loans")

    def staff_to_search(self) -> DataFrame:
        return directory.with_search_key(self.read("staff"))

    def match(
        self, join: Join, join_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> DataFrame:
        return join_fn(self.read(join.facts), self.read(join.dimension))


class TunedTables(BaselineTables):
    """The baseline tables plus statistics and copies optimised for joins and lookups."""

    def tune(self) -> None:
        warehouse = self.warehouse
        spark = self.warehouse.spark
        joins = (ENGAGEMENTS_TO_COMPANIES, LOANS_TO_STUDENTS)
        loans, staff = map(
            warehouse.catalog_table, ("loans_to_search", "staff_to_search")
        )
        id_cols = ["alumnoid", "libroid"]
        surname_cols = ["apmaterno", "search_key"]
        layout_tasks = [
            partial(
                join.lay_out,
                warehouse,
                self.read(join.facts),
                self.read(join.dimension),
            )
            for join in joins
        ] + [
            partial(
                store_for_search,
                loans,
                super().loans_to_search(),
                id_cols,
                ["fecha_termino"],
            ),
            partial(store_for_search, staff, super().staff_to_search(), surname_cols),
        ]
        run_concurrently(spark, layout_tasks)

        base_names = [warehouse.catalog_table(name).name for name in TABLES.values()]
        # Bucketed tables need no histograms because their hot keys are stored separately.
        bucketed_names = [
            name
            for j in joins
            for table in j.tables(warehouse)
            for name in table.tables()
        ]
        analyze_unbucketed = partial(
            planning.analyze, spark, *base_names, loans.name, skewed=SKEWED_COLUMNS
        )
        run_concurrently(
            spark,
            [
                analyze_unbucketed,
                partial(planning.analyze, spark, *bucketed_names, staff.name),
            ],
        )

    def loans_to_search(self) -> DataFrame:
        return self.read("loans_to_search")

    def staff_to_search(self) -> DataFrame:
        return self.read("staff_to_search")

    def match(
        self, join: Join, join_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> DataFrame:
        fact_table, dimension_table = join.tables(self.warehouse)
        return fact_table.match(dimension_table, join_fn)


def build_reports(
    tables: BaselineTables, criteria: SearchCriteria, run_date: date
) -> dict[str, tuple[DataFrame, Column]]:
    """Return each report's DataFrame and control total expression, keyed by report name."""
    staff = tables.staff_to_search()
    loans = tables.loans_to_search()
    codes = CodeLookups(tables.read("code_lists"))
    open_loan_count = count_if(isnull("fecha_entrega"))
    sales = list_cashier_sales(
        filter_tickets(tables.read("sales")), tables.read("staff"), codes
    )
    tiers = _evaluate_view(CLIENT_TIERS, ENGAGEMENTS_TO_COMPANIES, tables, run_date)
    by_second_surname = directory.find_by_second_surname(staff, criteria.second_surname)
    by_first_surname = directory.find_by_search_key(staff, criteria.first_surname)
    return {
        FINES.name: (
            _evaluate_view(FINES, LOANS_TO_STUDENTS, tables, run_date),
            total("net_fine"),
        ),
        CLIENT_TIERS.name: (tiers, total("tax_refund")),
        "cashier_sales": (sales, total("tickets")),
        "surname_lookup": (by_second_surname, total("sueldo")),
        "surname_lookup_ignore_case": (by_first_surname, total("sueldo")),
        "student_loans": (
            loans.filter(col("alumnoid") == criteria.student),
            open_loan_count,
        ),
        "book_loans": (loans.filter(col("libroid") == criteria.book), open_loan_count),
    }


def most_frequent(rows: DataFrame, column: str) -> int | None:
    """Return the most frequent non-null value of ``column``, breaking ties by lowest value."""
    counts = rows.groupBy(column).count().dropna()
    return counts.agg(min_by(column, struct(-col("count"), column))).first()[0]


def tune_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    second_surname: str = "PEREZ",
    first_surname: str = "romero",
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Tune the tables, and return each report's row count and control total before and after.

    The loan lookups use the student and the book with the most loans. The ``tuning_log`` table
    also records each query's plan and the number of rows read and shuffled.
    """
    warehouse = Warehouse(spark, output_dir)
    schema_dir = warehouse.path(SCHEMA)
    profiling_conf = planning.NO_EMPTY_PROPAGATION_CONF
    baseline = BaselineTables(Warehouse(new_session(spark, profiling_conf), schema_dir))
    tuned = TunedTables(
        Warehouse(new_session(spark, profiling_conf | planning.CBO_CONF), schema_dir)
    )
    baseline.store(Inputs(baseline.warehouse.spark, data_dir))
    hot_key_tasks = [
        partial(most_frequent, baseline.read("loans"), c)
        for c in ("alumnoid", "libroid")
    ]
    criteria = SearchCriteria(
        second_surname, first_surname, *run_concurrently(spark, hot_key_tasks)
    )

    def profile_reports(stage: str, tables: BaselineTables) -> list[tuple]:
        def profile_report(name: str, rows: DataFrame, control_total: Column) -> tuple:
            totals, *metrics = planning.profile_query(
                rows.agg(count("*"), control_total)
            )
            return stage, name, *totals, *metrics

        reports = build_reports(tables, criteria, run_date).items()
        return run_concurrently(
            spark, [partial(profile_report, name, *report) for name, report in reports]
        )

    baseline_profiles = profile_reports("before", baseline)
    tuned.tune()
    log_df = create_local_df(
        spark, baseline_profiles + profile_reports("after", tuned), LOG_COLUMNS
    )
    return warehouse.table("tuning_log").publish(log_df).select(log_df.columns[:4])


def gather_statistics(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write and analyze the reporting tables, and return their catalog statistics."""
    warehouse = Warehouse(spark, output_dir).schema(SCHEMA)
    BaselineTables(warehouse).store(Inputs(spark, data_dir))
    catalog_names = {
        name: warehouse.catalog_table(name).name for name in TABLES.values()
    }
    planning.analyze(spark, *catalog_names.values(), skewed=SKEWED_COLUMNS)
    return planning.get_catalog_statistics(spark, catalog_names)


def loans_with_students(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Bucket loans and people on the join key, and left join each loan to its student."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir).schema(SCHEMA)
    LOANS_TO_STUDENTS.lay_out(warehouse, inputs.loans, inputs.people)
    loans, people = LOANS_TO_STUDENTS.tables(warehouse)
    student_cols = ("dvrun", "pnombre", "appaterno", "apmaterno", "mail", "carreraid")
    return loans.join(people, "left").select(*inputs.loans.columns, *student_cols)


def _evaluate_view(
    view: View, join: Join, tables: BaselineTables, run_date: date
) -> DataFrame:
    """Run a view's SQL against ``tables`` as of ``run_date``."""
    spark = tables.warehouse.spark
    placeholders = tables.warehouse.views.publish_functions(view.functions)
    placeholders["today"] = f"DATE '{run_date}'"

    def run_join(facts: DataFrame, dimension: DataFrame) -> DataFrame:
        join_inputs = {join.facts: facts, join.dimension: dimension}
        return spark.sql(fill_placeholders(view.match, placeholders), **join_inputs)

    view_inputs = {ALIASES[table]: tables.read(ALIASES[table]) for table in view.inputs}
    return spark.sql(
        fill_placeholders(view.sql, placeholders),
        matched=tables.match(join, run_join),
        **view_inputs,
    )

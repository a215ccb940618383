"""Tests for persistent views, input aliases and SQL functions. All data is synthetic."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import DateTimeException
from pyspark.sql.functions import col

from cuadre.jobs import JOBS
from cuadre.reports.consulting.companies import CLIENT_TIERS
from cuadre.sources import definitions
from cuadre.sources.inputs import DataFolder, Inputs
from cuadre.sources.views import REPORT_DATE_CONF_KEY, AliasInUseError
from tests.support.compare import bag, collect_tuples
from tests.support.crashes import reset_catalog
from tests.support.plans import get_formatted_plan
from tests.support.rows import make_company, make_engagement
from tests.support.session import configured
from tests.support.tables import write_tables

TIERS_VIEW = CLIENT_TIERS.name


@pytest.fixture
def year(spark):
    return spark.sql("SELECT year(current_date())").first()[0]


@pytest.fixture
def inputs(spark, tmp_path, year):
    """Input tables where company n has one engagement that ended on December 31, n years ago."""
    engagements = [make_engagement(1, n, 5, date(year - n, 12, 31)) for n in (1, 2, 3)]
    companies = [make_company(n) for n in (1, 2, 3)]
    return Inputs(
        spark, write_tables(tmp_path / "data", asesoria=engagements, empresa=companies)
    )


def collect_client_ruts(df):
    return [row.rut for row in df.collect()]


def test_view_uses_session_report_date_or_defaults_to_current_date(
    spark, warehouse, inputs, year
):
    views = warehouse.views
    other_session = spark.newSession()
    with configured(spark, {REPORT_DATE_CONF_KEY: "1999-01-01"}):
        views.publish(CLIENT_TIERS, inputs)
    other_session.sql(f"SET {REPORT_DATE_CONF_KEY}={year - 2}-06-30")
    dec31_df = views.read(TIERS_VIEW, date(year - 1, 12, 31))
    jan1_df = views.read(TIERS_VIEW, date(year, 1, 1))
    assert (collect_client_ruts(dec31_df), collect_client_ruts(jan1_df)) == (
        ["2-"],
        ["1-"],
    )
    assert collect_client_ruts(other_session.table(views.public_name(TIERS_VIEW))) == [
        "3-"
    ]

    today_df = spark.table(views.public_name(TIERS_VIEW))
    assert (
        collect_client_ruts(today_df)
        == collect_client_ruts(views.read(TIERS_VIEW))
        == ["1-"]
    )
    assert (
        f"(fin_asesoria,{year - 1}-01-01), LessThan(fin_asesoria,{year}-01-01)"
        in get_formatted_plan(today_df)
    )
    assert f"LessThan(fin_asesoria,{year - 1}-01-01)" in get_formatted_plan(dec31_df)

    other_session.conf.set(REPORT_DATE_CONF_KEY, "next week")
    with pytest.raises(DateTimeException):
        other_session.table(views.public_name(TIERS_VIEW)).collect()


def test_alias_cannot_be_rebound_while_a_view_depends_on_it(spark, warehouse, inputs):
    views = warehouse.views
    views.publish(CLIENT_TIERS, inputs)
    warehouse.table("no_companies").publish(inputs.companies.filter("false"))
    rebound_inputs = Inputs(
        spark, DataFolder(inputs.data_dir, empresa=warehouse.path("no_companies"))
    )
    with pytest.raises(AliasInUseError, match=TIERS_VIEW):
        views.publish(
            definitions.View("other", "SELECT * FROM {companies}"), rebound_inputs
        )
    with pytest.raises(AliasInUseError):
        views.read_inputs(rebound_inputs, "empresa")
    assert (
        collect_client_ruts(views.read(TIERS_VIEW)) == ["1-"]
        and "other" not in views.restore()
    )

    views.drop(TIERS_VIEW)
    views.publish(CLIENT_TIERS, rebound_inputs)
    assert collect_client_ruts(views.read(TIERS_VIEW)) == []
    warehouse.table("no_companies").publish(inputs.companies)
    assert collect_client_ruts(views.read(TIERS_VIEW)) == ["1-"]


def test_view_script_is_plain_sql_and_written_once(
    spark, warehouse, inputs, output_dir
):
    for _ in range(2):
        warehouse.views.publish(CLIENT_TIERS, inputs)
    (script,) = Path(output_dir, "views").glob("*.sql")
    reset_catalog(spark, warehouse.schema("views").database)
    session = spark.newSession()
    for statement in filter(None, script.read_text(encoding="utf-8").split(";\n\n")):
        session.sql(statement)
    assert collect_client_ruts(
        session.table(warehouse.views.public_name(TIERS_VIEW))
    ) == ["1-"]


def test_published_sql_functions_match_python_formatters(
    spark, warehouse, awkward_data
):
    function_args = {
        definitions.TITLE_CASE: ["direccion"],
        definitions.JOINED: ["pnombre", "appaterno", "apmaterno"],
        definitions.PLAIN_RUT: ["numrun", "dvrun"],
        definitions.GROUPED_RUT: ["telefono", "estado"],
        definitions.WHOLE_YEARS: ["fecha_nacimiento", "fecha_inscripcion"],
    }
    names = warehouse.views.publish_functions(list(function_args))
    people_df = Inputs(spark.newSession(), awkward_data).people
    sql_exprs = [
        f"{names[function.name]}({', '.join(args)})"
        for function, args in function_args.items()
    ]
    python_exprs = [
        function.rule(*map(col, args)) for function, args in function_args.items()
    ]
    assert bag(people_df.selectExpr(*sql_exprs)) == bag(people_df.select(*python_exprs))
    query = (
        """SELECT {title_case}("o'HIGGINS-díaz"), {grouped_rut}(1234, 'K')""".format(
            **names
        )
    )
    assert collect_tuples(spark.sql(query)) == [("O'Higgins-Díaz", "1.234-K")]


@pytest.mark.parametrize(
    "report, alias",
    [("book_stock_control", "loans"), ("professional_pay_statement", "staff")],
)
def test_restores_stored_report_and_aliases_after_catalog_reset(
    spark, warehouse, awkward_data, report, alias
):
    result = JOBS[report](spark, awkward_data, output_dir=warehouse.root)
    expected = bag(result)
    for database in (warehouse.database, warehouse.schema("views").database):
        reset_catalog(spark, database)
    assert {report, alias} <= set(warehouse.views.restore())
    assert bag(warehouse.views.read(report).select(result.columns)) == expected
    assert not warehouse.views.read(alias).isEmpty()

"""Test that every job with a SQL equivalent matches DuckDB's rows and sort order."""

import pytest

from cuadre.equivalent_sql import load_equivalent_sql
from cuadre.jobs import JOBS
from cuadre.operators import skew
from tests.support.compare import assert_matches_sql, connect_duckdb
from tests.support.plans import get_formatted_plan, plans_written
from tests.support.session import NO_BROADCAST_CONF, configured

JOBS_WITH_SQL = [name for name, job in JOBS.items() if load_equivalent_sql(job)]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "EvalPython",
    "CollectLimit",
)


@pytest.fixture
def salted_data(spark, awkward_data, monkeypatch):
    """Yield the edge-case data with broadcasts off and a low hot-key threshold to force salting."""
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 2)
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 0)
    with configured(spark, NO_BROADCAST_CONF):
        yield awkward_data


@pytest.mark.parametrize("tables", ["sample_data", "awkward_data", "empty_data"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_equivalent_sql(spark, request, name, tables):
    job = JOBS[name]
    data_dir = request.getfixturevalue(tables)
    with plans_written() as write_plans:
        result_df = job(spark, data_dir)
    assert_matches_sql(result_df, load_equivalent_sql(job), data_dir)
    plan_text = "".join([*write_plans, get_formatted_plan(result_df)])
    assert [
        operator for operator in UNSCALABLE_OPERATORS if operator in plan_text
    ] == []


@pytest.mark.parametrize(
    "tables", ["sample_data", "awkward_data", "empty_data", "salted_data"]
)
def test_bonus_statement_matches_sql_and_has_gapless_sequence(spark, request, tables):
    job = JOBS["ticket_bonus_statement"]
    data_dir = request.getfixturevalue(tables)
    result_df = job(spark, data_dir)
    assert_matches_sql(
        result_df.drop("num"), load_equivalent_sql(job, "ticket_bonus_lines"), data_dir
    )
    sequence_numbers = sorted(row.num for row in result_df.collect())
    assert sequence_numbers == list(range(100, 100 + 10 * len(sequence_numbers), 10))


@pytest.mark.parametrize("tables", ["sample_data", "awkward_data"])
def test_datasets_produce_non_empty_results_for_every_job(request, tables):
    connection = connect_duckdb(request.getfixturevalue(tables))
    assert [
        name
        for name in JOBS_WITH_SQL
        if not len(connection.sql(load_equivalent_sql(JOBS[name])))
    ] == []

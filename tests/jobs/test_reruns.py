"""Test that jobs that write tables are idempotent and can safely resume after a crash."""

from datetime import date

import pytest

from cuadre.equivalent_sql import load_equivalent_sql
from cuadre.jobs import JOBS
from cuadre.plans.batch_load import BatchLoader
from cuadre.plans.close import build_close_stages, run_stages
from cuadre.sources.inputs import Inputs
from tests.support.compare import assert_matches_sql, bag

RUN_DATE = date(2025, 7, 15)


@pytest.fixture
def run(spark, awkward_data, output_dir):
    return lambda job_name, **kwargs: JOBS[job_name](
        spark, awkward_data, output_dir=output_dir, **kwargs
    )


@pytest.fixture
def assert_right(awkward_data):
    return lambda job_name, df: assert_matches_sql(
        df, load_equivalent_sql(JOBS[job_name]), awkward_data
    )


def test_salary_adjustment_applies_once_per_year(run):
    first_result = bag(run("salary_adjustment", run_date=date(2025, 1, 1)))
    assert bag(run("salary_adjustment", run_date=date(2025, 12, 31))) == first_result
    run("compound_salary_adjustments", run_date=date(2026, 1, 1))
    assert bag(run("salary_adjustment")) != first_result


def test_salary_update_preserves_other_columns(spark, run, awkward_data, warehouse):
    run("salary_adjustment")
    updated_df = warehouse.table("staff").read()
    source_df = Inputs(spark, awkward_data).staff
    assert updated_df.columns == source_df.columns
    assert bag(updated_df.drop("sueldo")) == bag(source_df.drop("sueldo"))


def test_consulting_close_can_resume_after_any_stage(
    spark, run, assert_right, awkward_data, warehouse
):
    stages = build_close_stages(Inputs(spark, awkward_data), warehouse, RUN_DATE)
    for stage in stages:
        assert run_stages(stages, warehouse, stop_after=stage.table) == [stage.table]
    assert run_stages(stages, warehouse) == []
    assert_right("consulting_close", run("consulting_close"))


def test_written_batch_stays_pending_until_committed(spark, awkward_data, warehouse):
    loader = BatchLoader(Inputs(spark, awkward_data).engagement_lines, warehouse)
    loader.run(halt_on=2)
    assert sorted(row.lote for row in loader.totals().collect()) == [-1, 2]
    assert loader.pending() == [2, 10]
    loader.run()
    assert loader.pending() == []


def test_upsert_engagements_is_idempotent(run):
    first_result = bag(run("upsert_engagements").drop("change_kind"))
    assert bag(run("upsert_engagements").drop("change_kind")) == first_result

"""Tests that tuning reduces the rows reports scan and shuffle without changing their results."""

import re

import pytest

from cuadre.jobs import JOBS
from cuadre.plans import tuning
from cuadre.sources.inputs import Inputs
from cuadre.sources.planning import get_catalog_statistics
from cuadre.sources.warehouse import Warehouse
from tests.support.compare import connect_duckdb
from tests.support.session import NO_BROADCAST_CONF, configured


@pytest.fixture(scope="module")
def tuned(spark, large_data, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("tuned")))
    with configured(spark, NO_BROADCAST_CONF):
        JOBS["tune_reports"](spark, large_data, output_dir=warehouse.root)
    return warehouse


@pytest.fixture(scope="module")
def log(tuned):
    return {
        (row.stage, row.report): row
        for row in tuned.table("tuning_log").read().collect()
    }


@pytest.mark.parametrize(
    "report",
    ["surname_lookup", "surname_lookup_ignore_case", "student_loans", "book_loans"],
)
def test_tuned_lookups_skip_most_rows(log, report):
    before = log["before", report]
    after = log["after", report]
    assert (
        0
        < before.row_count
        == after.row_count
        <= after.rows_read
        < before.rows_read / 2
    )


@pytest.mark.parametrize(
    "report, key",
    [
        ("late_return_fines", "alumnoid|numrun"),
        ("advised_company_tiers", "cod_empresa"),
    ],
)
def test_bucketed_joins_shuffle_only_hot_keys(log, report, key):
    before = log["before", report]
    after = log["after", report]
    shuffle_pattern = re.compile(
        rf"Exchange hashpartitioning\(({key})#(?s:.*?)FileScan parquet ([\w.]+)"
    )
    assert len({table for _, table in shuffle_pattern.findall(before.plan)}) == 2
    assert all("_hot_" in table for _, table in shuffle_pattern.findall(after.plan))
    assert after.rows_shuffled < before.rows_shuffled
    assert (after.row_count, after.control_total) == (
        before.row_count,
        before.control_total,
    )


def test_tuned_tables_match_inputs_and_have_statistics(spark, large_data, tuned):
    inputs = Inputs(spark, large_data)
    schema = tuned.schema("reporting")
    engagements, _ = tuning.ENGAGEMENTS_TO_COMPANIES.tables(schema)
    source_by_table = {
        "bucketed_engagements": inputs.engagements,
        "bucketed_loans": inputs.loans,
        "loans_to_search": inputs.loans,
        "staff_to_search": inputs.staff,
    }
    for name, source_df in source_by_table.items():
        stored_df = spark.table(f"{schema.database}.{name}").select(source_df.columns)
        assert (
            stored_df.count() == source_df.count()
            and stored_df.exceptAll(source_df).isEmpty()
        )

    split_tables = dict(zip(("ordinary", "hot"), engagements.tables()))
    catalog_stats = get_catalog_statistics(spark, split_tables).collect()
    row_counts = {row.table_name: row.row_count for row in catalog_stats}
    assert (
        sum(row_counts.values()) == inputs.engagements.count() < 12 * row_counts["hot"]
    )
    assert all(row.distinct_estimate for row in catalog_stats)


def test_statistics_are_exact_except_for_approximate_distinct_counts(
    spark, sample_data
):
    conn = connect_duckdb(sample_data)
    source_tables = {name: table for table, name in tuning.TABLES.items()}
    stats = JOBS["gather_statistics"](spark, sample_data).collect()
    assert {row.table_name for row in stats} == set(source_tables)
    for (
        table,
        column,
        row_count,
        null_count,
        distinct_count,
        min_value,
        max_value,
    ) in stats:
        data_type, *expected = conn.sql(f"""
            SELECT any_value(typeof(v)), count(*), count(*) - count(v), count(DISTINCT v),
                min(v)::VARCHAR, max(v)::VARCHAR
            FROM (SELECT {column} AS v FROM {source_tables[table]})
        """).fetchall()[0]
        assert [row_count, null_count, distinct_count] == [
            *expected[:2],
            pytest.approx(expected[2], rel=0.2),
        ]
        assert [min_value, max_value] == (
            [None, None] if data_type == "VARCHAR" else expected[3:]
        )

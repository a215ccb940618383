"""Test that approximate results stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from decimal import Decimal
from math import sqrt

import pytest

from cuadre.jobs import JOBS
from cuadre.quality.profiles import JOIN_KEYS, LARGEST_TABLES
from cuadre.reports.consulting.estimates import PERCENTILES
from tests.support.compare import bag, connect_duckdb

ENGAGEMENT_COMPANY_JOIN = "asesoria JOIN empresa USING (cod_empresa)"


@pytest.fixture(params=["large_data", "awkward_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_active_professional_counts_are_within_tolerance(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(f"""
        SELECT cod_sector, label, count(*), count(DISTINCT id_profesional)
        FROM (
            SELECT *, unnest([strftime(inicio_asesoria, '%Y-%m'), strftime(inicio_asesoria, '%Y'),
                'all']) AS label
            FROM {ENGAGEMENT_COMPANY_JOIN})
        GROUP BY ALL
    """)
    estimates = JOBS["approx_active_professionals"](spark, data_dir).collect()
    expected = [
        (*exact_fields, approx_count(distinct_count))
        for *exact_fields, distinct_count in sorted(exact.fetchall())
    ]
    assert sorted(map(tuple, estimates)) == expected


def test_fee_quantiles_are_within_rank_error(spark, data_dir):
    groups = connect_duckdb(data_dir).sql(f"""
        SELECT (cod_sector, year(inicio_asesoria)), list(honorario ORDER BY honorario)
        FROM {ENGAGEMENT_COMPANY_JOIN} WHERE honorario IS NOT NULL GROUP BY 1
    """)
    fees_by_group = dict(groups.fetchall())
    estimates = sorted(JOBS["approx_fee_quantiles"](spark, data_dir).collect())
    expected_keys = [
        (*group, percentile)
        for group in sorted(fees_by_group)
        for percentile in PERCENTILES
    ]
    assert [row[:3] for row in estimates] == expected_keys
    for sector, year, percentile, engagement_count, estimate in estimates:
        fees = fees_by_group[sector, year]
        lower_rank = bisect_left(fees, estimate)
        upper_rank = bisect_right(fees, estimate)
        assert engagement_count == len(fees)
        assert lower_rank < upper_rank
        assert 100 * lower_rank / engagement_count <= percentile + 0.5
        assert 100 * upper_rank / engagement_count >= percentile - 0.5


def test_heavy_keys_are_detected_with_counts_within_tolerance(spark, data_dir):
    heavy_keys = JOBS["approx_heavy_keys"](spark, data_dir).collect()
    for join_key in JOIN_KEYS:
        table, column = join_key.split(".")
        count_query = f"SELECT {column}, count(*) FROM {table} WHERE {column} IS NOT NULL GROUP BY 1"
        counts = dict(connect_duckdb(data_dir).sql(count_query).fetchall())
        row_count = sum(counts.values())
        reported = {
            row.key_value: row for row in heavy_keys if row.key_column == join_key
        }
        assert {
            value for value, count in counts.items() if count > row_count / 100
        } <= set(reported)
        for value, row in reported.items():
            assert counts[value] >= row_count / 200
            assert row.rows_estimate == pytest.approx(
                counts[value], abs=row_count / 200
            )
            assert row.column_rows == row_count


def test_estimated_profiles_are_within_tolerance(spark, data_dir):
    connection = connect_duckdb(data_dir)
    expected = []
    for table in LARGEST_TABLES:
        for column in connection.table(table).columns:
            count_query = f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {table}"
            [(row_count, non_null_count, distinct_count)] = connection.sql(
                count_query
            ).fetchall()
            expected.append(
                (
                    table,
                    column,
                    row_count,
                    row_count - non_null_count,
                    approx_count(distinct_count) if non_null_count else 0,
                )
            )
    profiles = JOBS["approx_profile_tables"](spark, data_dir).collect()
    assert sorted(map(tuple, profiles)) == sorted(expected)


def test_sampled_totals_are_within_six_standard_deviations(spark, data_dir):
    exact = connect_duckdb(data_dir).sql("""
        SELECT year(inicio_asesoria), count(*), sum(honorario), sum(honorario::DOUBLE ** 2)
        FROM asesoria GROUP BY 1 HAVING count(*) >= 200
    """)
    estimates_by_year = {
        row[0]: row for row in JOBS["sampled_fee_statistics"](spark, data_dir).collect()
    }
    for year, engagement_count, total_fees, sum_squared_fees in exact.fetchall():
        assert (
            estimates_by_year[year].jobs_estimate
            == 10 * estimates_by_year[year].sample_rows
        )
        assert estimates_by_year[year].jobs_estimate == pytest.approx(
            engagement_count, abs=18 * sqrt(engagement_count)
        )
        assert estimates_by_year[year].fees_estimate == pytest.approx(
            total_fees, abs=18 * sqrt(sum_squared_fees)
        )


def test_sampling_is_deterministic_per_seed(spark, sample_data):
    def run_with_seed(seed):
        job = JOBS["sampled_fee_statistics"]
        return bag(job(spark, sample_data, percent=Decimal(3), seed=seed))

    assert run_with_seed(1) == run_with_seed(1) != run_with_seed(2)

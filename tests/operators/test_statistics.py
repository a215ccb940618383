from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, when

from cuadre.operators.rows import create_local_df
from cuadre.operators.statistics import (
    compute_approx_profile,
    compute_exact_profile,
    find_heavy_hitters,
)
from tests.support.compare import bag


@pytest.fixture
def tables(spark):
    rows = [(9, "", None), (10, "a", None), (10, "A", None), (None, "a ", None)]
    populated_df = create_local_df(spark, rows, "n int, `it's text` string, day date")
    return {"filled": populated_df, "empty": spark.range(0)}


def test_exact_profile_compares_values_using_column_type(tables):
    assert bag(compute_exact_profile(tables)) == Counter(
        [
            ("filled", "n", 4, 1, 2, "9", "10"),
            ("filled", "it's text", 4, 0, 4, "", "a "),
            ("filled", "day", 4, 4, 0, None, None),
            ("empty", "id", 0, 0, 0, None, None),
        ]
    )


def test_approx_profile_is_exact_at_low_cardinality(tables):
    exact_df = compute_exact_profile(tables).drop("min_value", "max_value")
    assert bag(compute_approx_profile(tables)) == bag(exact_df)


def test_finds_heavy_hitters_when_cardinality_exceeds_counter_capacity(spark):
    per_mille = col("id") % 1000
    value = (
        when(per_mille < 11, -1)
        .when(per_mille < 15, -2)
        .when(per_mille < 348, -3)
        .otherwise(col("id"))
    )
    values_df = spark.range(300_000, numPartitions=6).select(value.alias("value"))
    nulls_df = spark.range(300_000).select(lit(None).cast("bigint"))
    heavy_hitters = find_heavy_hitters(
        values_df.union(nulls_df), "value", Decimal("0.01")
    ).collect()
    estimates = {row.key_value: row.rows_estimate for row in heavy_hitters}
    assert estimates == pytest.approx({-1: 3_300, -3: 99_900}, abs=300)
    assert {row.column_rows for row in heavy_hitters} == {300_000}

from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import size

from cuadre.operators.bands import join_bands, with_bands
from cuadre.operators.rows import create_local_df
from tests.support.compare import bag
from tests.support.plans import get_formatted_plan

LONG_MAX = 2**63 - 1
BANDS = [
    (-LONG_MAX - 1, -3),
    (-3, 0),
    (2, 8),
    (8, 15),
    (8, 15),
    (30, 20),
    (None, 50),
    (40, None),
]
BANDS += [(10**18, 10**18), (10**18 + 2, LONG_MAX)]
VALUES = [None, -LONG_MAX - 1, *range(-5, 55), *range(10**18 - 1, 10**18 + 3), LONG_MAX]


def find_matching_bands(value):
    return [
        band
        for band in BANDS
        if None not in (value, *band) and band[0] <= value <= band[1]
    ]


@pytest.fixture
def values(spark):
    return create_local_df(spark, [(value,) for value in VALUES], "value bigint")


@pytest.fixture
def bands(spark):
    return create_local_df(spark, BANDS, "low bigint, high bigint")


def test_inner_join_drops_unmatched_rows_and_emits_one_row_per_match(values, bands):
    expected = Counter(
        (value, *band) for value in VALUES for band in find_matching_bands(value)
    )
    assert bag(join_bands(values, bands, "value")) == expected


def test_left_join_keeps_unmatched_rows(values, bands):
    expected = Counter(
        (v, *band) for v in VALUES for band in find_matching_bands(v) or [(None, None)]
    )
    assert bag(join_bands(values, bands, "value", "left")) == expected


def test_with_bands_returns_one_row_per_input_row(values, bands):
    matched_df = with_bands(values, bands, "value").select("value", size("bands"))
    assert bag(matched_df) == Counter(
        (value, len(find_matching_bands(value))) for value in VALUES
    )


def test_uses_sort_merge_join_when_bands_cannot_be_broadcast(
    as_on_a_cluster, values, bands
):
    assert "SortMergeJoin" in get_formatted_plan(
        join_bands(values, bands, "value", "left")
    )


def test_band_validity_dates_are_inclusive(spark):
    def make_july_date(day):
        return date(2025, 7, day)

    dated_bands_df = create_local_df(
        spark,
        [
            (0, 9, make_july_date(2), make_july_date(3)),
            (0, 9, make_july_date(3), None),
            (0, 9, None, None),
        ],
        "low bigint, high bigint, valid_from date, valid_to date",
    )
    values_df = create_local_df(
        spark, [(5, make_july_date(day)) for day in (1, 2, 3, 4)], "value int, day date"
    )
    matched_df = with_bands(values_df, dated_bands_df, "value", valid_on="day").orderBy(
        "day"
    )
    assert [len(row.bands) for row in matched_df.collect()] == [0, 1, 2, 1]

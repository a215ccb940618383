from decimal import Decimal

from pyspark.sql.functions import col, lit

from cuadre.functions.money import (
    percent_of,
    precise_divide,
    raised_by,
    total,
    whole,
    rounded_mean,
)
from cuadre.operators.rows import create_local_df


def test_halves_round_away_from_zero(assert_maps):
    cases = {"0.50": 1, "2.50": 3, "-2.50": -3, "2.49": 2}
    assert_maps(
        whole,
        "decimal(5,2)",
        {Decimal(amount): expected for amount, expected in cases.items()},
    )


def test_raised_by_avoids_floating_point_error(assert_maps):
    assert round(50 * 1.15) == 57
    cases = {50: 58, -50: -58, 10**17 + 10: 115 * 10**15 + 12, None: None}
    assert_maps(lambda salary: raised_by(salary, 15), "bigint", cases)


def test_nested_percent_of_preserves_precision(assert_maps):
    def apply_percentages(amount):
        return percent_of(percent_of(amount, Decimal("2.75")), lit(Decimal("99.99")))

    assert_maps(apply_percentages, "bigint", {1: Decimal("0.02749725")})


def test_quotient_just_below_half_is_not_double_rounded(assert_maps):
    cases = {10**12: 0, 10**12 + 1: 1}
    assert_maps(
        lambda fees: whole(precise_divide(fees, lit(2 * 10**12 + 1))), "bigint", cases
    )


def test_division_by_zero_returns_null(assert_maps):
    assert_maps(
        lambda divisor: precise_divide(lit(5), divisor),
        "bigint",
        {0: None, 2: Decimal("2.5")},
    )


def test_aggregates_handle_nulls(spark):
    fees_df = create_local_df(spark, [(1,), (2,), (None,)], "fee bigint")
    result_df = fees_df.agg(
        total("fee"), total("fee", where=col("fee") > 5), rounded_mean("fee")
    )
    assert tuple(result_df.first()) == (3, 0, 2)

from datetime import date
from decimal import Decimal

from pyspark.sql.functions import array, lit

from cuadre.functions import display


def test_pesos_puts_minus_after_currency_symbol(assert_maps):
    cases = {
        0: "$0",
        999: "$999",
        1_234_567: "$1.234.567",
        -1_500: "$-1.500",
        None: "$",
    }
    assert_maps(display.pesos, "bigint", cases)


def test_aligned_pesos_never_truncates(assert_maps):
    cases = {
        -500: "      -$500",
        1_234_567: " $1.234.567",
        2**63 - 1: "$9.223.372.036.854.775.807",
        None: None,
    }
    assert_maps(display.aligned_pesos, "bigint", cases)


def test_decimal_comma_strips_only_trailing_fractional_zeros(assert_maps):
    cases = {
        "5.50": "5,5",
        "7.00": "7,",
        "100.00": "100,",
        "0.75": "0,75",
        "-0.05": "-0,05",
    }
    decimal_cases = {Decimal(amount): expected for amount, expected in cases.items()}
    assert_maps(display.decimal_comma, "decimal(8,2)", decimal_cases)


def test_formats_national_ids(assert_maps):
    def apply_formatters(number):
        formatters = (display.plain_rut, display.grouped_rut, display.aligned_rut)
        return array(*[formatter(number, lit("k")) for formatter in formatters])

    # Synthetic ID.
    cases = {1234567: ["1234567-k", "1.234.567-k", "  1.234.567-k"], None: ["-k"] * 3}
    assert_maps(apply_formatters, "bigint", cases)


def test_formats_dates(assert_maps):
    spanish_cases = {
        date(2024, 2, 3): "03 de Febrero   ",
        date(2024, 9, 30): "30 de Septiembre",
    }
    assert_maps(display.spanish_day, "date", {**spanish_cases, None: None})
    assert_maps(
        display.day_first, "date", {date(2024, 1, 31): "31-01-2024", None: None}
    )

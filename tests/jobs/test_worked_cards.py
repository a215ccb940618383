"""Tests for the card ledger jobs, using synthetic data and hand-calculated expected results."""

from datetime import date

import pytest

from cuadre.jobs import JOBS
from tests.support.compare import collect_tuples
from tests.support.rows import code
from tests.support.tables import get_arrow_schema, write_tables

CARDS = [{"nro_tarjeta": 1, "numrun": 70}]


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: sorted(
        collect_tuples(JOBS[name](spark, write_tables(tmp_path, **tables)))
    )


def day(month, day_of_month=1):
    return date(2025, month, day_of_month)


def rows(table, *values):
    return [
        dict(zip(get_arrow_schema(table).names, row, strict=True)) for row in values
    ]


def test_levy_uses_highest_matching_band_and_rounds_per_advance(run):
    advance = (1, 1, day(3), 10, 1, 0, 102, 1)
    actual = run(
        "cash_advance_levy",
        tramo_aporte=rows("tramo_aporte", (1, 10, 5), (10, 20, 3)),
        transaccion=rows(
            "transaccion",
            advance,
            advance,
            (1, 1, day(3, 31), 10, 1, 0, 103, 1),
            (1, 2, day(3), 21, 1, 0, 102, 1),
            (1, 3, day(4), 10, 1, 0, 101, 1),
        ),
    )
    assert actual == [(day(3), 3, 1, 1, 41, 2)]


def test_overpayment_is_not_applied_to_other_instalments(run):
    payment = (1, 1, 1, 2, day(7, 15), 40)
    actual = run(
        "overdue_instalments",
        tarjeta=CARDS,
        cuota=rows(
            "cuota",
            (1, 1, 1, day(6), 100),
            *[(1, 1, 2, day(7), 100)] * 2,
            (1, 1, 3, day(7, 15), 100),
            (9, 1, 1, day(7), 0),
        ),
        pago=rows(
            "pago",
            payment,
            payment,
            (2, 1, 1, 1, day(5), 150),
            (3, 1, 1, 2, day(7, 16), 60),
            (4, 1, 1, 2, None, 60),
        ),
    )
    assert actual == [(1, 70, 2, 200, 190, 1, 60, 14), (9, None, 1, 0, 0, 0, 0, 0)]


def test_balance_carries_forward_through_inactive_months(run):
    actual = run(
        "card_statements",
        tarjeta=CARDS,
        transaccion=rows(
            "transaccion",
            *[(1, 1, day(3), 100, 1, 110, 999, 1)] * 2,
            (1, 2, day(3, 31), 50, 1, 55, 103, 1),
            (1, 3, day(7), 50, 1, 55, 101, 1),
            (9, 1, day(3), 50, 1, 55, 101, 1),
        ),
        pago=rows(
            "pago",
            (1, 1, 8, 8, day(5), 200),
            (2, 1, 1, 1, None, 5),
            (3, 1, 1, 1, day(5), None),
        ),
    )
    assert actual == [
        (1, day(3), 70, 0, 100, 50, 15, 0, 165),
        (1, day(4), 70, 165, 0, 0, 0, 0, 165),
        (1, day(5), 70, 165, 0, 0, 0, 200, -35),
        (1, day(6), 70, -35, 0, 0, 0, 0, -35),
    ]


def test_delinquency_ages_monthly_and_reopens_after_payment_reversal(run):
    actual = run(
        "delinquency_roll_rates",
        cuota=rows("cuota", (1, 1, 1, day(3, 31), 100), (2, 1, 1, day(3, 31), 10)),
        pago=rows("pago", (1, 1, 1, 1, day(5, 31), 100), (2, 1, 1, 1, day(6, 30), -30)),
    )
    assert actual == [
        (day(3, 31), "new", "current", 2, 0, 1.0),
        (day(4, 30), "current", "1_30", 2, 110, 1.0),
        (day(5, 31), "1_30", "61_90", 1, 10, 0.5),
        (day(5, 31), "1_30", "current", 1, 0, 0.5),
        (day(6, 30), "61_90", "over_90", 1, 10, 1.0),
        (day(6, 30), "current", "over_90", 1, 30, 1.0),
    ]


def test_parent_rejection_cascades_to_child_rows(run):
    actual = run(
        "load_card_ledger",
        catalogo=[code("sucursal", 1)],
        tarjeta=CARDS,
        transaccion=rows(
            "transaccion",
            *[(1, 1, day(3), 1, 1, 1, 101, 1)] * 2,
            *[(1, 2, day(3), 1, 1, total, 101, 1) for total in (10, 10, 20)],
            (1, 3, day(3), 1, 1, 100, 101, 9),
            *[(9, 1, day(3), 1, 1, 1000, 999, 1)] * 2,
        ),
        cuota=rows(
            "cuota", (1, 1, 1, day(4), 5), (1, 2, 1, day(4), 6), (9, 1, 1, day(4), 7)
        ),
        pago=rows(
            "pago",
            (1, 1, 1, 1, None, None),
            (2, 1, 2, 1, None, 8),
            (3, 1, 1, 1, None, 9),
            (3, 1, 1, 1, None, None),
        ),
    )
    assert actual == [
        ("cuota", "loaded", 1, 5),
        ("cuota", "no_parent", 2, 13),
        ("pago", "key_conflict", 2, 9),
        ("pago", "loaded", 1, 0),
        ("pago", "no_parent", 1, 8),
        ("transaccion", "bad_code", 1, 100),
        ("transaccion", "copy", 2, 1001),
        ("transaccion", "key_conflict", 3, 40),
        ("transaccion", "loaded", 1, 1),
        ("transaccion", "no_parent", 1, 1000),
    ]

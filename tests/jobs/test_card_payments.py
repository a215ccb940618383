"""Test posting, interest and allocation against hand-calculated results on synthetic data."""

from datetime import date

import pytest
from pyspark.sql.functions import input_file_name

from cuadre.jobs import JOBS
from cuadre.maintenance.postings import InstalmentLedger
from cuadre.sources import sizing
from cuadre.sources.inputs import Inputs
from tests.support.compare import bag, collect_tuples
from tests.support.plans import (
    max_partition_share,
    get_formatted_plan,
    plans_written,
    count_plan_operators,
)
from tests.support.session import NO_BROADCAST_CONF, configured
from tests.support.tables import write_tables


def make_instalment(instalment_number, amount, month, day=10, card=1):
    key = {"nro_tarjeta": card, "nro_transaccion": 1, "nro_cuota": instalment_number}
    return key | {"fecha_venc_cuota": date(2025, month, day), "valor_cuota": amount}


def make_payment(payment_id, instalment_number, amount, month=None, day=None, card=1):
    key = {
        "nro_pago": payment_id,
        "nro_tarjeta": card,
        "nro_transaccion": 1,
        "nro_cuota": instalment_number,
    }
    return key | {
        "fecha_pago": month and date(2025, month, day),
        "monto_pagado": amount,
    }


@pytest.fixture
def data(tmp_path):
    return lambda instalments, payments: write_tables(
        tmp_path / "data", cuota=instalments, pago=payments
    )


def test_posting_is_idempotent_and_rewrites_only_affected_partitions(
    spark, data, warehouse
):
    instalments = [
        make_instalment(1, 100, 5),
        make_instalment(1, 100, 5),
        make_instalment(2, 100, 6),
        make_instalment(3, 100, 9),
    ]
    payments = [
        *[make_payment(1, 1, 60, 6, 30)] * 2,
        make_payment(2, 2, None, 6, 30),
        make_payment(3, 1, -10, 7, 15),
        make_payment(4, 3, 500, 7, 15),
        make_payment(5, 3, 1, 7, 16),
        make_payment(6, 9, 1, 7, 15),
        make_payment(7, 2, 1),
    ]
    inputs = Inputs(spark, data(instalments, payments))
    ledger = InstalmentLedger(warehouse)

    def read_published_rows():
        published_df = spark.newSession().table(ledger.table.name).orderBy("nro_cuota")
        return collect_tuples(
            published_df.select("payments", "monto_pagado", "last_run")
        )

    def get_instalment_files():
        return set(collect_tuples(ledger.read().select("nro_cuota", input_file_name())))

    ledger.open(inputs.instalments)
    ledger.post(inputs.payments, date(2025, 6, 30))
    ledger.post(inputs.payments, date(2025, 7, 14))
    files_before = get_instalment_files()
    ledger.prepare(inputs.payments, date(2025, 7, 15))
    assert (
        read_published_rows() == [(1, 60, 1), (1, 0, 1), (0, None, None)]
        and get_instalment_files() == files_before
    )

    for day in (15, 15, 14):
        ledger.post(inputs.payments, date(2025, 7, day))
        assert read_published_rows() == [(2, 50, 3), (1, 0, 1), (1, 500, 3)]
    assert [number for number, _ in get_instalment_files() & files_before] == [2]

    JOBS["post_payments"](
        spark, inputs.data_dir, run_date=date(2025, 7, 16), output_dir=warehouse.root
    )
    assert read_published_rows() == [(2, 50, 3), (1, 0, 1), (2, 501, 4)]
    unposted_df = ledger.unposted.read().select("nro_pago", "reason")
    assert sorted(collect_tuples(unposted_df)) == [(6, "unmatched"), (7, "undated")]


def test_reversal_rolls_back_target_run_and_preserves_later_runs(
    spark, data, warehouse
):
    instalments = [
        make_instalment(1, 100, 5),
        make_instalment(2, 100, 6),
        make_instalment(3, 100, 9),
        make_instalment(4, 100, 10),
    ]
    payments = [
        make_payment(1, 1, 60, 6, 29),
        make_payment(2, 4, 40, 6, 30),
        make_payment(3, 1, 30, 7, 2),
        make_payment(4, 2, 20, 7, 3),
        make_payment(5, 3, 10, 7, 4),
        make_payment(6, 3, None, 7, 15),
        make_payment(7, 4, 5, 7, 5),
    ]
    inputs = Inputs(spark, data(instalments, payments))
    ledger = InstalmentLedger(warehouse)

    def read_published_rows():
        published_df = spark.newSession().table(ledger.table.name).orderBy("nro_cuota")
        return collect_tuples(
            published_df.select("payments", "monto_pagado", "fecha_pago", "last_run")
        )

    def get_instalment_files():
        return set(collect_tuples(ledger.read().select("nro_cuota", input_file_name())))

    ledger.open(inputs.instalments)
    ledger.post(inputs.payments, date(2025, 6, 30))
    # Payment 7 is removed from the source between an uncommitted attempt at run 2 and its retry.
    ledger.prepare(inputs.payments, date(2025, 7, 14))
    for day in (14, 15):
        ledger.post(inputs.payments.filter("nro_pago != 7"), date(2025, 7, day))
    files_before = get_instalment_files()
    unpaid_row = (0, None, None, None)
    latest_run_row = (1, 0, date(2025, 7, 15), 3)

    for _ in range(2):
        InstalmentLedger(warehouse).reverse(2)
        ledger.post(inputs.payments, date(2025, 7, 15))
        first_row = (1, 60, date(2025, 6, 29), 1)
        last_row = (1, 40, date(2025, 6, 30), 1)
        assert read_published_rows() == [
            first_row,
            unpaid_row,
            latest_run_row,
            last_row,
        ]
    assert [number for number, _ in get_instalment_files() & files_before] == [4]

    ledger.reverse(1)
    assert read_published_rows() == [unpaid_row, unpaid_row, latest_run_row, unpaid_row]
    assert len(ledger.runs()) == 3 and ledger.reversed_runs() == {1, 2}
    with pytest.raises(ValueError, match="3 that are posted"):
        ledger.reverse(4)


def test_interest_stops_on_payment_date_and_resumes_after_reversal(spark, data):
    instalments = [
        make_instalment(1, 1000, 5, 29),
        make_instalment(2, 250, 5, 29),
        make_instalment(3, 9000, 7, 15),
        make_instalment(4, 70, 1),
    ]
    payments = [
        make_payment(1, 1, 400, 6, 3),
        *[make_payment(2, 1, 600, 6, 5)] * 2,
        make_payment(3, 1, -100, 6, 30),
        make_payment(4, 1, 100),
        make_payment(5, 2, 9000, 6, 1),
        make_payment(6, 4, 70, 1, 11),
    ]
    assert sorted(
        collect_tuples(
            JOBS["card_interest_accrual"](spark, data(instalments, payments))
        )
    ) == [
        # A balance of 1,250 accrues 2.5 pesos of interest over two days.
        (1, date(2025, 5, 1), 2, 4, 3),
        # The overdue balance is 1,000 for two days, 600 for two days and 100 for one day.
        (1, date(2025, 6, 1), 1, 5, 3),
        (1, date(2025, 7, 1), 1, 15, 2),
    ]


def test_credit_is_allocated_to_oldest_instalments_per_card(spark, data, warehouse):
    instalments = [
        make_instalment(4, 100, 3),
        make_instalment(3, 100, 4),
        make_instalment(2, 100, 9),
        make_instalment(1, -20, 10),
    ]
    instalments += [make_instalment(5, 10, 11), make_instalment(1, 50, 1, card=2)]
    payments = [
        make_payment(1, 4, 70, 3, 1),
        make_payment(2, 2, 130, 7, 15),
        *[make_payment(3, 9, 25, 7, 1)] * 2,
        make_payment(4, 3, 100, 7, 16),
        make_payment(5, 9, -8, 7, 1, card=2),
        make_payment(6, 1, 40, 7, 1, card=3),
    ]
    job = JOBS["payment_allocation"]
    result_df = job(spark, data(instalments, payments), output_dir=warehouse.root)
    ordered_df = result_df.orderBy("nro_tarjeta", "due_date").drop(
        "nro_transaccion", "due_date"
    )
    assert collect_tuples(ordered_df) == [
        (1, 4, 30, 30, 0, 45),
        (1, 3, 100, 45, 55, 0),
        (1, 2, 0, 0, 0, 0),
        (1, 1, 0, 0, 0, 0),
        (1, 5, 10, 0, 10, 0),
        (2, 1, 50, 0, 50, -8),
    ]
    credits_df = warehouse.table("card_credits").read()
    assert sorted(collect_tuples(credits_df)) == [(1, 75, 0), (2, -8, -8), (3, 40, 40)]


@pytest.fixture
def busy_card(data, monkeypatch):
    """Write 300 single-instalment plans with every row duplicated, and set 10 rows per task."""
    monkeypatch.setattr(sizing, "TASK_ROWS", 10)
    instalments = [
        make_instalment(1, 100, 1 + n % 6) | {"nro_transaccion": n} for n in range(300)
    ]
    payments = [
        make_payment(n, 1, n, 5, 1) | {"nro_transaccion": n} for n in range(0, 300, 10)
    ]
    return data(instalments * 2, payments * 2)


@pytest.mark.parametrize(
    "name", ["overdue_instalments", "delinquency_roll_rates", "card_interest_accrual"]
)
def test_large_tables_are_shuffled_once_with_partitions_sized_by_row_count(
    spark, busy_card, name
):
    expected = bag(JOBS[name](spark, busy_card))
    with configured(spark, NO_BROADCAST_CONF):
        result_df = JOBS[name](spark, busy_card)
        query_plans = [get_formatted_plan(result_df)]
        assert bag(result_df) == expected
    assert (
        count_plan_operators(query_plans, "Exchange", "nro_cuota")
        == count_plan_operators(query_plans, "Exchange", ", 66)")
        == 2
    )


def test_allocation_parallelism_scales_with_instalment_count(spark, busy_card):
    expected = bag(JOBS["payment_allocation"](spark, busy_card))
    with configured(spark, NO_BROADCAST_CONF), plans_written() as query_plans:
        result_df = JOBS["payment_allocation"](spark, busy_card)
        assert bag(result_df) == expected and max_partition_share(result_df) < 1 / 4
    assert (
        count_plan_operators(query_plans[:1], "Exchange", "nro_cuota")
        == count_plan_operators(query_plans, "Exchange", ", 66)")
        == 2
    )

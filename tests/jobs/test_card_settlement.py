"""Test card reconciliation, settlement and deferral using hand-calculated synthetic examples."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, xxhash64

from cuadre.maintenance.deferrals import defer_instalments
from cuadre.maintenance.postings import InstalmentLedger
from cuadre.reports.cards.settlement import (
    BUCKETED_TABLE_NAMES,
    card_payoff_quotes,
    reconcile_card_plans,
    reconcile_plans,
)
from cuadre.sources import buckets
from cuadre.sources.inputs import Inputs
from cuadre.sources.planning import profile_query
from cuadre.sources.schemas import TRANSACTION_KEY
from tests.support.compare import collect_tuples
from tests.support.crashes import Crash, crash_on_write
from tests.support.plans import max_partition_share
from tests.support.tables import write_parquet_file, write_tables


def make_purchase(plan_id, instalment_count, amount):
    terms = {
        "total_cuotas_transaccion": instalment_count,
        "monto_total_transaccion": amount,
    }
    return {"nro_tarjeta": 1, "nro_transaccion": plan_id} | terms


def make_instalment(plan_id, instalment_number, amount=100, due=(8, 10), card=1):
    key = {
        "nro_tarjeta": card,
        "nro_transaccion": plan_id,
        "nro_cuota": instalment_number,
    }
    return key | {"fecha_venc_cuota": date(2025, *due), "valor_cuota": amount}


def make_payment(plan_id, instalment_number, amount, day=15, card=1):
    key = {
        "nro_tarjeta": card,
        "nro_transaccion": plan_id,
        "nro_cuota": instalment_number,
    }
    payment_id = int(f"{card}{plan_id}{instalment_number}{day}")
    return key | {
        "nro_pago": payment_id,
        "fecha_pago": date(2025, 7, day),
        "monto_pagado": amount,
    }


def test_reconciliation_reports_first_matching_finding_per_plan(spark, tmp_path):
    transactions = [
        *[make_purchase(1, 2, 202)] * 2,
        make_purchase(2, 2, 203),
        make_purchase(3, 2, 200),
    ]
    transactions += [
        make_purchase(4, 1, 100),
        make_purchase(4, 1, 101),
        make_purchase(5, 1, 100),
        make_purchase(6, 1, 100),
    ]
    numbers_by_plan = {1: (1, 2, 2), 2: (1, 2), 3: (1, 3), 4: (1,), 6: (1,), 7: (1,)}
    instalments = [
        make_instalment(plan_id, number)
        for plan_id in numbers_by_plan
        for number in numbers_by_plan[plan_id]
    ]
    payments = [
        *[make_payment(1, 1, 130)] * 2,
        make_payment(1, 9, 5, day=16),
        make_payment(6, 2, 40),
        make_payment(8, 1, None),
    ]
    data_dir = write_tables(
        tmp_path, transaccion=transactions, cuota=instalments, pago=payments
    )
    result_df = reconcile_plans(
        *map(Inputs(spark, data_dir).table, BUCKETED_TABLE_NAMES), date(2025, 7, 15)
    )
    assert sorted(collect_tuples(result_df.drop("nro_tarjeta"))) == [
        (1, 2, 202, 2, 200, 130, 100, 0, "sound"),
        (2, 2, 203, 2, 200, 0, 200, 0, "wrong_amount"),
        (3, 2, 200, 2, 200, 0, 200, 0, "wrong_instalments"),
        (4, None, None, 1, 100, 0, 100, 0, "conflicting_terms"),
        (5, 1, 100, 0, 0, 0, 0, 0, "no_plan"),
        (6, 1, 100, 1, 100, 0, 100, 40, "unplaced_payments"),
        (7, None, None, 1, 100, 0, 100, 0, "no_transaction"),
        (8, None, None, 0, 0, 0, 0, 0, "no_transaction"),
    ]


def test_reconciliation_uses_bucketing_and_quotes_shuffle_only_aggregates(
    spark, sample_data, output_dir
):
    row_count = sum(
        Inputs(spark, sample_data).table(name).count() for name in BUCKETED_TABLE_NAMES
    )
    plans_df = reconcile_card_plans(spark, sample_data, output_dir=output_dir)
    query_profile = profile_query(plans_df.agg(F.max(xxhash64("*"))))
    assert query_profile.rows_read == row_count and query_profile.rows_shuffled < 50

    quotes_df = card_payoff_quotes(spark, sample_data, output_dir=output_dir)
    assert profile_query(quotes_df.agg(F.max(xxhash64("*")))).rows_shuffled < row_count


def test_quotes_reflect_new_payments_and_reuse_unchanged_bucketed_tables(
    spark, tmp_path, warehouse
):
    instalments = [
        make_instalment(1, 1, 1000, (7, 5)),
        make_instalment(1, 2, 1000),
        make_instalment(1, 1, 50, (7, 15), card=2),
    ]
    payments = [
        make_payment(1, 1, 400, day=11),
        make_payment(1, 9, 30),
        make_payment(1, 1, 80, card=3),
    ]
    data_dir = write_tables(tmp_path / "data", cuota=instalments, pago=payments)

    def compute_quotes():
        return sorted(
            collect_tuples(
                card_payoff_quotes(spark, data_dir, output_dir=warehouse.root)
            )
        )

    # A balance of 1,000 for five days and 600 for five days accrues 8 pesos of interest.
    card_1_quote = (1, 2, 600, 1000, 8, 30, 1578, 0)
    card_3_quote = (3, 0, 0, 0, 0, 80, 0, 80)
    assert compute_quotes() == [card_1_quote, (2, 1, 0, 50, 0, 0, 50, 0), card_3_quote]
    write_parquet_file(
        tmp_path / "data" / "pago.parquet",
        "pago",
        [*payments, make_payment(1, 1, 50, card=2)],
    )
    assert compute_quotes() == [card_1_quote, (2, 0, 0, 0, 0, 0, 0, 0), card_3_quote]
    assert [
        len(warehouse.versions(name).history())
        for name in BUCKETED_TABLE_NAMES.values()
    ] == [0, 1, 2]


def test_bucket_count_scales_with_row_count_despite_small_byte_size(
    spark, tmp_path, warehouse, monkeypatch
):
    assert buckets.estimate_bucket_count(spark.range(10), spark.range(6_000_000)) == 12

    monkeypatch.setattr(buckets, "BUCKET_ROWS", 20)
    data_dir = write_tables(
        tmp_path / "data", cuota=[make_instalment(plan_id, 1) for plan_id in range(500)]
    )
    quotes_df = card_payoff_quotes(spark, data_dir, output_dir=warehouse.root)
    assert collect_tuples(quotes_df) == [(1, 500, 0, 50_000, 0, 0, 50_000, 0)]
    assert (
        warehouse.bucketed_table(BUCKETED_TABLE_NAMES["cuota"], TRANSACTION_KEY)
        .layout()
        .buckets
        == 32
    )


def test_reconciliation_parallelism_increases_when_plans_exceed_bucket_capacity(
    spark, tmp_path, output_dir, monkeypatch
):
    monkeypatch.setattr(buckets, "BUCKET_ROWS", 20)
    for plan_count in (100, 600):
        transactions = [make_purchase(plan_id, 1, 100) for plan_id in range(plan_count)]
        instalments = [make_instalment(plan_id, 1) for plan_id in range(plan_count)]
        data_dir = write_tables(
            tmp_path / "data", transaccion=transactions, cuota=instalments
        )
        plans_df = reconcile_card_plans(spark, data_dir, output_dir=output_dir)
        assert collect_tuples(plans_df.groupBy("finding").count()) == [
            ("sound", plan_count)
        ]
    assert max_partition_share(plans_df) < 1 / 12


def test_deferral_reschedules_open_instalments_once_and_later_payments_still_match(
    spark, tmp_path, warehouse
):
    due_dates = {1: (8, 31), 2: (9, 30), 3: (10, 31)}
    instalments = [
        make_instalment(1, number, due=due) for number, due in due_dates.items()
    ]
    # Card 1 is just inside the grace period, and card 2 is just outside it.
    instalments += [
        make_instalment(2, 1, due=(6, 15)),
        make_instalment(2, 2),
        make_instalment(3, 1),
        make_instalment(3, 2, due=(9, 10)),
    ]
    instalments += [
        make_instalment(4, 1, due=(6, 14), card=2),
        make_instalment(5, 1, card=2),
    ]
    payments = [
        make_payment(1, 1, 99),
        make_payment(3, 1, 100),
        make_payment(1, 2, 70, day=20),
    ]
    data_dir = write_tables(tmp_path / "data", cuota=instalments, pago=payments)
    ledger = InstalmentLedger(warehouse)

    def get_instalment_files():
        files_df = ledger.read().select(
            "nro_transaccion", "nro_cuota", input_file_name()
        )
        return set(collect_tuples(files_df))

    # Crash after opening the ledger and posting payments, but before rescheduling instalments.
    with crash_on_write("instalments", after=2), pytest.raises(Crash):
        defer_instalments(spark, data_dir, output_dir=warehouse.root)
    files_before = get_instalment_files()
    for _ in range(2):
        rows = defer_instalments(spark, data_dir, output_dir=warehouse.root).collect()
        assert {row[1:3]: (row[3].month, row[3].day) for row in rows} == {
            **{(1, 1): (11, 30), (1, 2): (12, 30), (1, 3): (10, 31)},
            **{(2, 1): (6, 15), (2, 2): (10, 10), (3, 1): (8, 10), (3, 2): (10, 10)},
            **{(4, 1): (6, 14), (5, 1): (8, 10)},
        }
        assert len(rows) == len(instalments)
    assert sorted(row[:2] for row in get_instalment_files() & files_before) == [
        (1, 3),
        (2, 1),
        (4, 1),
    ]
    assert warehouse.table("deferrals").read().count() == 4

    ledger.post(Inputs(spark, data_dir).payments, date(2025, 7, 20))
    december_df = ledger.table.read().filter(col("due_month") == date(2025, 12, 1))
    assert collect_tuples(december_df.select("nro_cuota", "monto_pagado")) == [(2, 70)]

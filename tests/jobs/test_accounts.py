"""Tests that parent surrogate keys are stable and propagate to child rows. All data is synthetic."""

import pytest

from cuadre.loading.accounts import ClientAccounts
from cuadre.operators import skew
from cuadre.operators.rows import create_local_df
from cuadre.sources.schemas import INPUT_SCHEMAS
from tests.support.compare import collect_tuples
from tests.support.crashes import Crash, crash_on_write, reset_catalog
from tests.support.session import NO_BROADCAST_CONF, configured


def engagements(spark, first_fee, *key_pairs):
    rows = [(*pair, fee, None, None) for fee, pair in enumerate(key_pairs, first_fee)]
    return create_local_df(spark, rows, INPUT_SCHEMAS["asesoria"])


def test_account_ids_are_stable_across_crash_corrected_retry_and_restart(
    spark, warehouse, monkeypatch
):
    loader = ClientAccounts(warehouse, start=100, step=10)
    loader.book(engagements(spark, 0, (2, 1), (1, 5), (2, 1), (None, 5)), "opening")
    with crash_on_write("account_engagements"), pytest.raises(Crash):
        loader.book(engagements(spark, 4, (1, 5), (3, 3)), "monday")
    assert loader.engagements.read().count() == 4

    reset_catalog(spark, warehouse.database)
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 0)
    loader = ClientAccounts(warehouse, start=100, step=10)
    with configured(spark, NO_BROADCAST_CONF):
        for _ in range(2):
            loader.book(engagements(spark, 4, (1, 5), (3, 3), (0, 9)), "monday")
        loader.book(engagements(spark, 7, (0, 9)), "tuesday")

    expected_accounts = [(100, 1, 5), (110, 2, 1), (120, 3, 3), (130, 0, 9)]
    assert sorted(collect_tuples(loader.accounts.read())) == expected_accounts
    engagement_rows = loader.engagements.read().orderBy("honorario").collect()
    assert [row.account_id for row in engagement_rows] == [
        110,
        100,
        110,
        None,
        100,
        120,
        130,
        130,
    ]

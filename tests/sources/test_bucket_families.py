"""Test co-bucketed fact tables and the rebucketing that keeps them aligned as they grow."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cuadre.sources import buckets
from cuadre.sources.buckets import rebucket_if_needed, apply_on_buckets
from cuadre.sources.planning import profile_query
from tests.support.compare import bag
from tests.support.crashes import Crash, crash_on_write
from tests.support.plans import max_partition_share
from tests.support.session import NO_BROADCAST_CONF, configured

KEY, ROWS = ["card", "purchase"], 3000


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    with configured(spark, NO_BROADCAST_CONF):
        yield


def facts(spark, hot_card, hot_purchase):
    """Build a fact table with the given key in a third of the rows and some partially null keys."""
    return spark.range(ROWS, numPartitions=4).selectExpr(
        f"CASE WHEN id % 3 = 0 THEN {hot_card} WHEN id % 101 != 0 THEN id % 23 END AS card",
        f"if(id % 3 = 0, {hot_purchase}, nullif(id % 19, 18)) AS purchase",
        "id AS amount",
    )


def balances(owed, paid):
    sums = [
        df.groupBy(KEY).agg(F.sum("amount").alias(name))
        for name, df in zip("ab", (owed, paid))
    ]
    return sums[0].join(sums[1], KEY, "full")


def test_facts_with_different_hot_keys_join_without_shuffling_other_keys(
    spark, warehouse
):
    dfs = [facts(spark, 7, 1), facts(spark, 5, 2)]
    tables = [warehouse.bucketed_table(name, KEY) for name in ("owed", "paid")]
    for table, df in zip(tables, dfs):
        table.publish_skewed(df, 8)
    assert [table.layout().hot_keys for table in tables] == [
        ['["7","1"]'],
        ['["5","2"]'],
    ]
    assert bag(apply_on_buckets(balances, *tables)) == bag(balances(*dfs))

    # Keys such as (7, 2) only partially match each hot key and must stay in their buckets.
    owed, paid = (
        table.divided(['["7","1"]', '["5","2"]', '["3","3"]']) for table in tables
    )
    assert set(bag(owed[1].select(KEY).dropna())) == {(7, 1), (5, 2), (3, 3)}
    assert max_partition_share(owed[1]) < 1 / 2
    profile = profile_query(balances(owed[0], paid[0]).agg(F.sum("a"), F.sum("b")))
    assert (
        "Exchange hashpartitioning" not in profile.plan and profile.rows_shuffled <= 8
    )

    # This table has narrower key types and stores its null keys in the buckets.
    lookup_df = (
        dfs[1].selectExpr("int(card)", "int(purchase)", "1L AS amount").distinct()
    )
    lookup_table = warehouse.bucketed_table("known", KEY)
    lookup_table.publish(lookup_df, 8)
    assert bag(tables[0].join(lookup_table, "left_semi")) == bag(
        dfs[0].join(lookup_df, KEY, "left_semi")
    )

    def sum_by_key(first_df, second_df):
        return first_df.union(second_df).groupBy(KEY).agg(F.sum("amount"))

    assert bag(apply_on_buckets(sum_by_key, tables[0], lookup_table)) == bag(
        sum_by_key(dfs[0], lookup_df)
    )


def test_rebucketing_runs_only_when_needed_and_resumes_after_crash(
    spark, warehouse, monkeypatch
):
    loans, people = (
        warehouse.bucketed_table(name, "id") for name in ("loans", "people")
    )
    initial_df = spark.range(200).selectExpr("greatest(id, 50) AS id")
    batch_df = spark.range(ROWS)
    loans.publish_skewed(initial_df, 8)
    people.publish(spark.range(100), 8)
    loans.append(batch_df, change="monday")
    expected = bag(initial_df.union(batch_df).filter("id < 100"))

    def list_files():
        return [set(table.read().inputFiles()) for table in (loans, people)]

    files_before = list_files()
    rebucket_if_needed(loans, people)
    assert list_files() == files_before and loans.layout().hot_keys == ["50"]

    monkeypatch.setattr(buckets, "MAX_DELIVERIES", 0)
    rebucket_if_needed(loans, people)
    assert (
        loans.deliveries() == 0
        and loans.layout().hot_keys == []
        and list_files()[1] == files_before[1]
    )

    monkeypatch.setattr(buckets, "BUCKET_BYTES", 1)
    monkeypatch.setattr(buckets, "MAX_BUCKETS", 16)
    with crash_on_write("people"), pytest.raises(Crash):
        rebucket_if_needed(loans, people)
    assert [table.layout().buckets for table in (loans, people)] == [16, 8]
    assert bag(loans.join(people, "left_semi")) == expected

    files_before = list_files()
    rebucket_if_needed(loans, people)
    loans.append(batch_df, change="monday")
    assert list_files()[0] == files_before[0] and people.layout().buckets == 16
    assert bag(loans.join(people, "left_semi")) == expected
    assert (
        "Exchange hashpartitioning"
        not in profile_query(loans.join(people).agg(count("*"))).plan
    )

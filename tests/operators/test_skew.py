import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from cuadre.operators import skew
from cuadre.operators.layout import range_partition_and_sort
from cuadre.operators.rows import create_local_df
from cuadre.operators.skew import KeySet, hot_keys, join_dimension
from tests.support.compare import bag, collect_tuples
from tests.support.plans import max_partition_share, get_formatted_plan
from tests.support.session import configured


@pytest.fixture
def dimension(spark):
    """Return two rows for each key below 500, with a narrower key type than the fact table."""
    return spark.range(1000).selectExpr("int(id % 500) AS key", "id AS n")


def test_small_tables_are_broadcast_without_salting(skewed, dimension):
    plan = get_formatted_plan(join_dimension(skewed, dimension, "key"))
    assert "BroadcastHashJoin" in plan
    assert "_salt" not in plan


def test_hot_keys_detects_only_skewed_key_and_null(as_on_a_cluster, skewed):
    assert sum(map(len, hot_keys(skewed, ["key"]).values())) == 2


def test_many_hot_keys_are_salted_by_frequency(spark, as_on_a_cluster):
    df = spark.range(18_000_000).selectExpr("if(id % 3 = 0, -1, id div 3 % 300) AS key")
    with configured(spark, {"spark.sql.shuffle.partitions": "600"}):
        keys_by_salt_count = hot_keys(df, ["key"])
    assert sum(map(len, keys_by_salt_count.values())) == 301
    assert len(keys_by_salt_count[max(keys_by_salt_count)]) == 1 and max(
        keys_by_salt_count
    ) >= 64 * min(keys_by_salt_count)


def test_hot_keys_are_cached_per_table_and_key(spark, as_on_a_cluster, sample_data):
    first_df, second_df = (
        spark.read.parquet(f"{sample_data}/asesoria.parquet") for _ in range(2)
    )
    assert hot_keys(first_df, ["cod_empresa"]) is hot_keys(second_df, ["cod_empresa"])


def test_small_file_with_many_rows_is_not_broadcast(spark, warehouse, skewed):
    stored_df = warehouse.table("t").publish(spark.range(100_000).toDF("key"))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert "Broadcast" not in get_formatted_plan(
            join_dimension(skewed, stored_df, "key", "left")
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_does_not_change_the_result(as_on_a_cluster, skewed, dimension, how):
    def summarize(df):
        return bag(df.groupBy(df.drop("id").columns).agg(count("*"), F.sum("id")))

    salted_df = join_dimension(skewed, dimension, "key", how)
    assert "_salt" in get_formatted_plan(salted_df)
    assert summarize(salted_df) == summarize(skewed.join(dimension, "key", how))


def test_salting_reduces_partition_skew(as_on_a_cluster, skewed, dimension):
    assert max_partition_share(skewed.join(dimension, "key", "left")) > 0.5
    assert max_partition_share(join_dimension(skewed, dimension, "key", "left")) < 0.3


def test_rejects_joins_that_keep_unmatched_dimension_rows(skewed, dimension):
    with pytest.raises(ValueError, match="full"):
        join_dimension(skewed, dimension, "key", "full")


@pytest.mark.parametrize("limit", [0, 3])
def test_key_set_flags_only_matching_non_null_keys(
    spark, as_on_a_cluster, skewed, monkeypatch, limit
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", limit)
    flagged_df = KeySet(
        create_local_df(spark, [(7,), (5000,), (None,)], "key bigint")
    ).mark(skewed, "hit")
    assert collect_tuples(flagged_df.filter("hit").select("key").distinct()) == [(7,)]
    assert ("Broadcast" in get_formatted_plan(flagged_df)) == bool(limit)


def test_range_sort_splits_equal_values_across_partitions(as_on_a_cluster, skewed):
    sorted_df = range_partition_and_sort(skewed.select("key").fillna(-1), [desc("key")])
    keys = [row.key for row in sorted_df.collect()]
    assert len(keys) == 120_000
    assert keys == sorted(keys, reverse=True)
    assert max_partition_share(sorted_df) < 0.2

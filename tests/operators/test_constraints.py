from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from cuadre.operators.constraints import (
    Check,
    ForeignKey,
    KeyNotExists,
    Unique,
    find_orphan_keys,
    find_duplicate_or_null_keys,
    apply_constraints,
)
from cuadre.operators.rows import create_local_df
from tests.support.compare import bag, collect_tuples
from tests.support.plans import max_partition_share


def test_rejection_reason_is_first_violated_constraint(spark):
    expected = [
        (1, -1, 99, "negative"),
        (1, 0, 99, "orphan"),
        (1, 5, 10, None),
        (1, 5, 10, "repeat"),
        (1, 6, None, "repeat"),
        (2, None, None, None),
        (3, 1, 10, "taken"),
    ]
    df = create_local_df(
        spark, [row[:3] for row in expected], "key int, fee int, parent int"
    )
    constraints = [
        Check("negative", col("fee") >= 0),
        ForeignKey("orphan", "parent", create_local_df(spark, [(10,)], "id int")),
        KeyNotExists("taken", create_local_df(spark, [(3,)], "key int")),
        Unique("repeat", ["key"], prefer=["fee"]),
    ]
    assert bag(apply_constraints(df, constraints)) == Counter(expected)


def test_unique_deduplicates_hot_key_without_partition_skew(as_on_a_cluster, skewed):
    checked_df = apply_constraints(skewed, [Unique("repeat", ["key"], prefer=["id"])])
    valid_df = checked_df.filter("reason IS NULL").select("key", "id")
    assert bag(valid_df) == bag(skewed.groupBy("key").min("id"))
    assert checked_df.count() == 120_000
    assert max_partition_share(checked_df.filter("reason = 'repeat'")) < 0.3


def test_duplicate_key_check_bounds_partition_size_at_high_cardinality(spark):
    duplicated_df = spark.range(6_000_000).select((col("id") % 3_000_000).alias("key"))
    partition_counts = (
        find_duplicate_or_null_keys(duplicated_df, ["key"])
        .groupBy(spark_partition_id())
        .count()
    )
    total_keys, max_partition_keys = partition_counts.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_keys == 3_000_000 and max_partition_keys < 275_000


def test_duplicate_key_check_includes_partially_null_keys(spark):
    df = create_local_df(spark, [(1, 1), (1, 1), (1, 2), (1, None)], "a int, b int")
    assert bag(find_duplicate_or_null_keys(df, ["a", "b"])) == Counter(
        [(1, 1, 2), (1, None, 1)]
    )


def test_orphan_key_check_ignores_partially_null_keys(spark):
    child_df = create_local_df(
        spark, [(1, 1), (1, 2), (1, 2), (9, None)], "a int, b int"
    )
    parent_df = create_local_df(spark, [(1, 1), (1, 1), (2, 2)], "x int, y int")
    assert collect_tuples(find_orphan_keys(child_df, ["a", "b"], parent_df)) == [
        (1, 2, 2)
    ]

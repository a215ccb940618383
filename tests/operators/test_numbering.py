import pytest
from pyspark.sql.functions import asc_nulls_last, lit

from cuadre.operators.numbering import add_sequence_column
from cuadre.operators.rows import create_local_df
from tests.support.compare import collect_tuples
from tests.support.plans import max_partition_share


@pytest.mark.parametrize("partitions", [1, 5])
def test_sequence_follows_sort_order_for_any_partitioning(
    spark, as_on_a_cluster, partitions
):
    names_df = create_local_df(
        spark, [("c",), (None,), ("a",), ("c",), ("b",)], "name string"
    )
    numbered_df = add_sequence_column(
        names_df.repartition(partitions),
        "n",
        [asc_nulls_last("name")],
        start=100,
        step=10,
    )
    assert collect_tuples(numbered_df) == [
        (100, "a"),
        (110, "b"),
        (120, "c"),
        (130, "c"),
        (140, None),
    ]


def test_numbers_duplicate_rows_without_partition_skew(as_on_a_cluster, skewed):
    numbered_df = add_sequence_column(skewed.select("key"), "n", ["key"])
    assert [row.n for row in numbered_df.collect()] == list(range(1, 120_001))
    assert max_partition_share(numbered_df) < 0.2


def test_populates_existing_column(spark):
    df = spark.range(2).withColumn("n", lit(None).cast("bigint"))
    assert collect_tuples(add_sequence_column(df, "n", ["id"], start=0, step=-1)) == [
        (0, 0),
        (-1, 1),
    ]


def test_empty_input_returns_empty_result(spark):
    assert add_sequence_column(spark.range(0), "n", ["id"]).isEmpty()


def test_rejects_zero_step(spark):
    with pytest.raises(ValueError, match="step"):
        add_sequence_column(spark.range(1), "n", ["id"], step=0)

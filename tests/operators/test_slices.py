from pyspark.sql import functions as F

from cuadre.operators.slices import apply_in_slices
from cuadre.sources import sizing
from cuadre.sources.planning import profile_query
from tests.support.compare import bag


def totals(*tables):
    sums = [
        df.groupBy("key").agg(F.sum("id").alias(name)) for name, df in zip("ab", tables)
    ]
    return sums[0].join(sums[1], "key", "full")


def test_slicing_preserves_results_and_preaggregates_hot_keys(
    spark, as_on_a_cluster, skewed, monkeypatch
):
    monkeypatch.setattr(sizing, "TASK_ROWS", 5000)
    other_df = spark.range(2000).selectExpr("id", "int(nullif(id % 1500, 3)) AS key")
    sliced_df = apply_in_slices(totals, ["key"], skewed, other_df)
    assert bag(sliced_df) == bag(totals(skewed, other_df))
    # Of the 122,000 rows, 90,000 have one of the two hot keys.
    assert profile_query(sliced_df.agg(F.sum("a"), F.sum("b"))).rows_shuffled < 40_000

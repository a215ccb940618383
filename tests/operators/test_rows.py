from pyspark.sql.functions import col

from cuadre.operators.rows import select_max_per_key, create_local_df, update_where
from tests.support.compare import collect_tuples


def test_update_where_uses_original_values_and_skips_null_conditions(spark):
    df = create_local_df(spark, [(1, 2), (4, 3), (None, 5)], "a int, b int")
    swapped_df = update_where(df, col("a") < col("b"), {"a": col("b"), "b": col("a")})
    assert collect_tuples(swapped_df) == [(2, 1), (4, 3), (None, 5)]


def test_select_max_per_key_returns_entire_row(spark):
    rows = [("z", 1, None), ("a", 1, -5), ("b", 1, -5), ("b", 1, -5), (None, 2, None)]
    df = create_local_df(spark, rows, "note string, key int, rank int")
    result_df = select_max_per_key(df, ["key"], ["rank"], count_as="n").orderBy("key")
    assert collect_tuples(result_df) == [("b", 1, -5, 4), (None, 2, None, 1)]

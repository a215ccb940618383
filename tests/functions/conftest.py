import pytest
from pyspark.sql.functions import col

from cuadre.operators.rows import create_local_df


@pytest.fixture
def assert_maps(spark):
    """Assert that a column function maps each key of ``cases`` to its expected value."""

    def check(column_fn, input_type, cases):
        input_df = create_local_df(
            spark, [(value,) for value in cases], f"given {input_type}"
        )
        assert (
            dict(input_df.select("given", column_fn(col("given"))).collect()) == cases
        )

    return check

import pytest
from pyspark.sql.functions import col, when

from tests.support.session import NO_BROADCAST_CONF, NO_COALESCE_CONF, configured


@pytest.fixture
def as_on_a_cluster(spark):
    with configured(spark, NO_BROADCAST_CONF | NO_COALESCE_CONF):
        yield


@pytest.fixture
def skewed(spark):
    """Return 120,000 rows with a skewed ``key``: 7 in half of the rows and null in a quarter."""
    bucket = col("id") % 4
    key = when(bucket < 2, 7).when(bucket == 2, col("id") % 1001)
    return spark.range(120_000, numPartitions=32).withColumn("key", key)

"""Size estimates for choosing a join strategy (broadcast or shuffle) and a partition count."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

# Target rows per task. This many narrow rows use tens of megabytes per sort or hash table.
TASK_ROWS = 500_000

# A hash table can be this many times larger than the compressed files that it is built from.
_MAX_EXPANSION_FACTOR = 32
_ROW_OVERHEAD_BYTES = 40


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate, which is based on file sizes and overestimates after joins."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(rows: DataFrame) -> int:
    """Return the task count for ``TASK_ROWS`` rows per task, with at least one task per core.

    This triggers a count job.
    """
    return max(
        ceil(rows.count() / TASK_ROWS),
        rows.sparkSession.sparkContext.defaultParallelism,
    )


def looks_small(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the broadcast threshold. Triggers no job."""
    return estimated_bytes(rows) <= broadcast_limit(rows.sparkSession)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the in-memory size of ``rows`` is within the broadcast threshold.

    This triggers a count job if the estimate is too close to the threshold to be conclusive.
    """
    estimate = estimated_bytes(rows)
    limit = broadcast_limit(rows.sparkSession)
    if estimate > limit or estimate * _MAX_EXPANSION_FACTOR <= limit:
        return estimate <= limit
    return (
        rows.count() * (rows._jdf.schema().defaultSize() + _ROW_OVERHEAD_BYTES) <= limit
    )

"""Check that staging and checkpointing write to the shared checkpoint directory, not executors."""

import pytest
from pyspark.sql.functions import col, raise_error

from cuadre.sources.folders import Folder, get_checkpoint_dir
from cuadre.sources.staging import IterationStager, checkpoint_rows, stage
from tests.support.compare import collect_tuples


def test_staged_rows_are_read_from_checkpoint_dir(spark):
    staged_df = stage(spark.range(1, numPartitions=1))
    assert collect_tuples(staged_df) == [(0,)]
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in f
        for f in staged_df.inputFiles()
    )


def test_checkpoint_rows_truncates_lineage_with_reliable_checkpoint(spark):
    lineage = (
        checkpoint_rows(spark.range(9).repartition(3)).rdd.toDebugString().decode()
    )
    assert "ReliableCheckpointRDD" in lineage
    assert "Shuffle" not in lineage


def test_stager_deletes_only_its_own_previous_iterations(spark):
    checkpoint_dir = Folder(spark, get_checkpoint_dir(spark))
    stager = IterationStager()
    df = initial_df = stage(spark.range(1, numPartitions=1))
    entries_before = set(checkpoint_dir.names())
    for _ in range(3):
        df = stager.stage(df.withColumn("id", col("id") + 1))
    assert (collect_tuples(initial_df), collect_tuples(df)) == ([(0,)], [(3,)])
    assert len(set(checkpoint_dir.names()) - entries_before) == 1


def test_failed_iteration_leaves_previous_result_readable(spark):
    stager = IterationStager()
    df = stager.stage(spark.range(1, numPartitions=1))
    with pytest.raises(Exception, match="stopped"):
        stager.stage(df.withColumn("id", raise_error("stopped").cast("bigint")))
    assert collect_tuples(df) == [(0,)]

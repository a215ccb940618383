from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error, when

from cuadre.sources.folders import Folder
from cuadre.sources.versions import format_batch_label
from cuadre.sources.warehouse import Warehouse
from tests.support.compare import collect_tuples
from tests.support.session import configured


def ids(df):
    return sorted(row.id for row in df.collect())


def make_failing_df(spark):
    """Return a DataFrame whose last task fails after the others have written their files."""
    failing_col = when(col("id") < 7, col("id")).otherwise(raise_error("task failed"))
    return spark.range(8, numPartitions=4).select(failing_col.alias("id"))


def test_publish_replaces_table_without_affecting_existing_readers(spark, warehouse):
    snapshot_df = warehouse.table("t").publish(spark.range(2))
    warehouse.table("t").publish(snapshot_df.withColumn("id", col("id") + 10))
    assert ids(warehouse.table("t").read()) == [10, 11]
    assert ids(snapshot_df) == [0, 1]


def test_failed_write_commits_no_rows_or_label(spark, warehouse):
    table = warehouse.table("t")
    table.publish(spark.range(1))
    with pytest.raises(SparkRuntimeException):
        table.publish(make_failing_df(spark), changes=["update"])
    with pytest.raises(SparkRuntimeException):
        table.append(make_failing_df(spark), change="batch")
    assert ids(table.read()) == [0]
    assert not table.includes("update")

    table.append(spark.range(5, 6), change="batch")
    assert ids(table.read()) == [0, 5]


def test_labelled_append_is_idempotent_across_rewrites(spark, warehouse):
    table = warehouse.table("t")
    table.append(spark.range(1), change="batch-1")
    table.publish(table.read())
    table.append(spark.range(1), change="batch-1")
    table.append(spark.range(1), change="batch-10")
    assert ids(table.read()) == [0, 0]


def test_long_version_history_requires_few_filesystem_calls(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("cuadre.sources.versions.VERSIONS_PER_FOLDER", 8)
    table = warehouse.table("t")
    for batch in range(40):
        table.publish(
            spark.range(batch + 1, numPartitions=1), changes=[format_batch_label(batch)]
        )

    with (
        patch.object(
            Folder, "names", autospec=True, side_effect=Folder.names
        ) as names_spy,
        patch.object(
            Folder, "contains", autospec=True, side_effect=Folder.contains
        ) as contains_spy,
    ):
        assert [table.includes(format_batch_label(batch)) for batch in (0, 39, 40)] == [
            True,
            True,
            False,
        ]
        assert (names_spy.call_count, contains_spy.call_count) == (6, 3)
        assert ids(table.read()) == list(range(40))
        assert (names_spy.call_count, contains_spy.call_count) == (6 + 2, 3 + 1)


def test_writes_commit_when_success_markers_are_disabled(spark, warehouse):
    with configured(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        warehouse.table("t").publish(spark.range(1))
        warehouse.catalog_table("c").rebuild("id bigint", spark.range(1))
    assert warehouse.table("t").exists()
    assert warehouse.table("c").exists()


def test_missing_table_reads_as_empty_only_with_declared_schema(warehouse):
    assert warehouse.table("t", "id bigint").read().isEmpty()
    with pytest.raises(FileNotFoundError):
        warehouse.table("t").read()


def test_rejects_path_traversal_in_labels(spark, warehouse):
    with pytest.raises(ValueError, match="label"):
        warehouse.table("t").publish(spark.range(1), changes=["../other"])


def test_publish_preserves_unrelated_files_in_table_dir(spark, warehouse, output_dir):
    notes_path = Path(output_dir, "t", "notes.txt")
    notes_path.parent.mkdir(parents=True)
    notes_path.write_text("keep")
    warehouse.table("t").publish(spark.range(1))
    assert ids(warehouse.table("t").read()) == [0]
    assert notes_path.read_text() == "keep"


def test_replace_partitions_preserves_other_partitions(spark, warehouse):
    def make_df(start, end, note):
        return spark.range(start, end).select(
            col("id").cast("int"), lit(note).alias("note")
        )

    table = warehouse.partitioned_table("t", "id", "id int, note string")
    table.publish(make_df(7, 9, "dropped"))
    table.publish(make_df(0, 2, "old"))
    table.replace_partitions(make_df(1, 3, "new"))
    reloaded_df = warehouse.partitioned_table("t", "id", "id int, note string").read()
    assert collect_tuples(reloaded_df.orderBy("id")) == [
        (0, "old"),
        (1, "new"),
        (2, "new"),
    ]


def test_warehouses_without_explicit_root_do_not_share_tables(spark):
    Warehouse(spark).table("t").publish(spark.range(1))
    assert not Warehouse(spark).table("t").exists()

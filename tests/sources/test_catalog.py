import os
from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException

from cuadre.operators.rows import create_local_df
from cuadre.sources.catalog import register_temp_view
from cuadre.sources.inputs import Inputs
from cuadre.sources.warehouse import Warehouse
from tests.support.compare import bag, collect_tuples


def test_rebuild_does_not_duplicate_rows(spark, warehouse):
    for _ in range(2):
        stored_df = warehouse.catalog_table("t").rebuild("id bigint", spark.range(2))
    assert bag(stored_df) == bag(warehouse.table("t").read()) == Counter([(0,), (1,)])


def test_rebuild_matches_columns_by_name_and_applies_defaults(spark, warehouse):
    df = create_local_df(spark, [(2, 1)], "b int, a int")
    stored_df = warehouse.catalog_table("t").rebuild(
        "a int, b bigint, c int DEFAULT 7, d date", df
    )
    assert collect_tuples(stored_df) == [(1, 2, 7, None)]


def test_null_in_required_column_aborts_insert(spark, warehouse):
    table = warehouse.catalog_table("t")
    table.recreate("id bigint")
    df = spark.range(8, numPartitions=4).selectExpr("nullif(id, 7) AS id")
    with pytest.raises(SparkRuntimeException, match="id must not be null"):
        table.insert(df, required=True)
    assert table.read().isEmpty()


def test_failed_rebuild_preserves_previous_version(spark, warehouse):
    table = warehouse.catalog_table("t")
    table.rebuild("id bigint", spark.range(3))
    with pytest.raises(SparkRuntimeException):
        table.rebuild(
            "id bigint", spark.range(3).selectExpr("nullif(id, 2) AS id"), required=True
        )
    assert table.read().count() == warehouse.table("t").read().count() == 3
    assert collect_tuples(
        table.rebuild("id bigint, n int DEFAULT 7", spark.range(1))
    ) == [(0, 7)]


def test_add_column_does_not_rewrite_files(spark, warehouse):
    table = warehouse.catalog_table("t")
    table.create_from(spark.range(1))
    files_before = table.read().inputFiles()
    table.add_column("note string")
    assert table.read().inputFiles() == files_before
    assert collect_tuples(table.read()) == [(0, None)]


def test_added_column_is_readable_without_catalog(spark, warehouse):
    table = warehouse.catalog_table("t")
    table.create_from(spark.range(16, numPartitions=16))
    table.add_column("note string")
    table.insert(create_local_df(spark, [(16, "new")], "id bigint, note string"))
    assert bag(warehouse.table("t").read()) == bag(table.read())


def test_alias_resolves_to_latest_table_version(spark, warehouse):
    table = warehouse.catalog_table("t")
    table.create_from(spark.range(1))
    table.alias("other_name")
    table.publish(spark.range(5, 6))
    assert collect_tuples(spark.table("other_name")) == [(5,)]


def test_only_public_aliases_are_visible_to_other_sessions(
    spark, warehouse, empty_data
):
    register_temp_view("mine", spark.range(1))
    warehouse.views.read_inputs(Inputs(spark, empty_data), "prestamo")
    catalog = spark.newSession().catalog
    assert not catalog.tableExists("mine")
    assert catalog.tableExists(warehouse.views.public_name("loans"))


def test_supports_relative_path_with_special_characters(spark, tmp_path):
    warehouse = Warehouse(spark, os.path.relpath(tmp_path / "year's end 100%"))
    table = warehouse.catalog_table("t")
    table.rebuild("id bigint", spark.range(1))
    table.publish(table.read().union(spark.range(1)))
    assert bag(table.read()) == bag(warehouse.table("t").read()) == Counter({(0,): 2})

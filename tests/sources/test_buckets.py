from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, raise_error, when

from cuadre.sources import buckets
from cuadre.sources.planning import profile_query
from tests.support.compare import bag
from tests.support.plans import max_partition_share
from tests.support.session import NO_BROADCAST_CONF, configured

LOAN_COUNT = 6000


@pytest.fixture
def rows(spark):
    """Return loans and people DataFrames.

    Student 7 has a third of the loans, and some loans have a null or unmatched student key.
    """
    student_expr = (
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 50 = 1 THEN NULL ELSE id % 1100 END"
    )
    loans = spark.range(LOAN_COUNT, numPartitions=4).selectExpr(
        "id AS loan", f"{student_expr} AS student"
    )
    people = spark.range(1002).selectExpr(
        "if(id < 1000, id, id - 993) AS person", "id AS name"
    )
    return loans, people


@pytest.fixture
def tables(spark, warehouse, rows):
    loans = warehouse.bucketed_table("loans", "student")
    people = warehouse.bucketed_table("people", "person")
    loans.publish_skewed(rows[0], 8)
    people.publish(rows[1], 8)
    with configured(spark, NO_BROADCAST_CONF):
        yield loans, people


def test_bucketed_join_matches_plain_join_even_above_broadcast_limit(
    tables, rows, monkeypatch
):
    (loans, people), condition = tables, col("student") == col("person")
    assert [bag(table.read()) for table in tables] == list(map(bag, rows))
    for how in ("inner", "left", "left_semi", "left_anti"):
        assert bag(loans.join(people, how)) == bag(
            rows[0].join(rows[1], condition, how)
        )
    with pytest.raises(ValueError, match="full"):
        loans.join(people, "full")

    monkeypatch.setattr(buckets, "MAX_BROADCAST_ROWS", 1)
    assert "Broadcast" not in profile_query(loans.join(people).agg(count("*"))).plan
    assert bag(loans.join(people)) == bag(rows[0].join(rows[1], condition))


def test_bucketed_join_avoids_shuffle_and_partition_skew(spark, tables, rows):
    loans, people = tables
    baseline = profile_query(
        rows[0].join(rows[1], col("student") == col("person")).agg(F.sum("name"))
    )
    bucketed = profile_query(loans.join(people).agg(F.sum("name")))
    assert bucketed.result == baseline.result
    assert (
        "Exchange hashpartitioning" not in bucketed.plan
        and "Bucketed: true" in bucketed.plan
    )
    assert bucketed.rows_shuffled < 50 and baseline.rows_shuffled > LOAN_COUNT
    assert max_partition_share(loans.join(people)) < 1 / 4

    files = [Path(urlparse(file).path) for file in loans.read().inputFiles()]
    assert max(pq.read_metadata(file).num_rows for file in files) < LOAN_COUNT / 8
    hot_key_df = spark.table(loans.tables()[1])
    assert {row.student for row in hot_key_df.collect()} == {7, None}


def test_failed_hot_key_write_preserves_previous_version(tables, rows):
    loans, _ = tables
    fail_on_hot_key = when(col("student") == 7, raise_error("stop")).otherwise(
        col("loan")
    )
    with pytest.raises(SparkRuntimeException):
        loans.publish_skewed(rows[0].withColumn("loan", -fail_on_hot_key), 8)
    assert bag(loans.read()) == bag(rows[0])


def make_loan_batch(spark, size, student_expr):
    ids_df = spark.range(LOAN_COUNT, LOAN_COUNT + size, numPartitions=2)
    return ids_df.selectExpr(f"int({student_expr}) AS student", "id AS loan")


def test_append_is_idempotent_and_preserves_existing_files_and_bucketing(
    spark, tables, rows
):
    (loans, people), condition = tables, col("student") == col("person")
    # Student 5 is a hot key within the batch, but not across the whole table.
    batch_df = make_loan_batch(
        spark, 400, "element_at(array(7, 5, NULL, id % 900), int(id % 4) + 1)"
    )
    files_before = set(loans.read().inputFiles())
    for _ in range(2):
        loans.append(batch_df, change="monday")
    loans.append(batch_df.limit(0), change="tuesday")

    assert files_before < set(
        loans.read().inputFiles()
    ) and loans.layout().hot_keys == ["7"]
    expected_df = rows[0].unionByName(batch_df).join(rows[1], condition, "left")
    assert bag(loans.join(people, "left")) == bag(expected_df)
    profile = profile_query(loans.join(people).agg(F.sum("name")))
    assert (
        "Exchange hashpartitioning" not in profile.plan and profile.rows_shuffled < 50
    )


def test_new_hot_key_moves_all_its_rows_to_hot_key_table(spark, tables, rows):
    loans, _ = tables
    first_df = make_loan_batch(spark, 300, "5")
    second_df = make_loan_batch(spark, 200, "5")
    loans.append(first_df, change="monday")
    assert loans.layout().hot_keys == ["7"]
    loans.append(second_df, change="tuesday")
    loans.append(first_df, change="monday")

    assert sorted(loans.layout().hot_keys) == ["5", "7"]
    assert spark.table(loans.tables()[0]).filter("student = 5").isEmpty()
    assert bag(loans.read()) == bag(
        rows[0].unionByName(first_df).unionByName(second_df)
    )


def test_failed_append_is_not_visible_and_can_be_retried(spark, tables, rows):
    loans, _ = tables
    batch_df = make_loan_batch(spark, 100, "id % 50")
    fail_on_hot_key = when(col("student") == 7, raise_error("stop")).otherwise(
        col("loan")
    )
    with pytest.raises(SparkRuntimeException):
        loans.append(batch_df.withColumn("loan", fail_on_hot_key), change="monday")
    assert bag(loans.read()) == bag(rows[0])
    loans.append(batch_df, change="monday")
    assert bag(loans.read()) == bag(rows[0].unionByName(batch_df))


def test_bucket_layout_persists_after_catalog_entries_are_dropped(
    spark, warehouse, tables
):
    tables[0].append(make_loan_batch(spark, 100, "id % 50"), change="monday")
    before = profile_query(tables[0].join(tables[1]).agg(F.sum("name"), count("*")))
    # Drop tables and views individually, since dropping the database also deletes its directory.
    # Skip temporary views: Spark lists them under every database, though they belong to none.
    for table in (
        t for t in spark.catalog.listTables(warehouse.database) if not t.isTemporary
    ):
        object_type = "VIEW" if table.tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {object_type} {warehouse.database}.{table.name}")

    loans = warehouse.bucketed_table("loans", "student")
    people = warehouse.bucketed_table("people", "person")
    after = profile_query(loans.join(people).agg(F.sum("name"), count("*")))
    assert (
        after.result == before.result and "Exchange hashpartitioning" not in after.plan
    )
    with pytest.raises(FileNotFoundError):
        warehouse.bucketed_table("books", "book").read()

import re

from pyspark.sql.functions import col, collect_list, sort_array, struct

from cuadre.session import new_session
from cuadre.sources.planning import (
    CBO_CONF,
    analyze,
    get_catalog_statistics,
    profile_query,
)
from tests.support.compare import collect_tuples
from tests.support.plans import get_formatted_plan
from tests.support.session import NO_BROADCAST_CONF


def test_catalog_statistics_persist_until_data_changes(spark, warehouse):
    table = warehouse.catalog_table("t")
    columns = ("nullif(id % 4, 0) AS n", "'x' AS t", "array(id) AS nested")
    table.create_from(spark.range(9).selectExpr(*columns))
    assert get_catalog_statistics(spark, {"t": table.name}).first()[2:] == (None,) * 5

    analyze(spark, table.name)
    assert collect_tuples(get_catalog_statistics(spark, {"t": table.name})) == [
        ("t", "n", 9, 3, 3, "1", "3"),
        ("t", "t", 9, 0, 1, None, None),
    ]
    table.publish(table.read().filter("n = 1"))
    assert get_catalog_statistics(spark, {"t": table.name}).first().row_count is None


def test_histogram_prevents_broadcast_of_hot_key_rows(spark, warehouse):
    table = warehouse.catalog_table("loans")
    table.create_from(
        spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 7, id % 1000) AS book")
    )
    session = new_session(
        spark, CBO_CONF | {"spark.sql.autoBroadcastJoinThreshold": "20k"}
    )

    def is_broadcast(book_id):
        loans = session.table(table.name).filter(col("book") == book_id)
        return "BroadcastExchange" in get_formatted_plan(
            loans.join(session.range(30_000), "id")
        )

    analyze(session, table.name)
    assert is_broadcast(7) and is_broadcast(500)
    analyze(session, table.name, skewed=["book", "absent"])
    assert not is_broadcast(7) and is_broadcast(500)
    stats_df = get_catalog_statistics(spark, {"t": table.name})
    assert collect_tuples(stats_df.select("column_name", "max_value")) == [
        ("id", "29999"),
        ("book", "999"),
    ]


def test_cbo_runs_selective_join_first_without_changing_results(spark, warehouse):
    tables = {
        "loans": spark.range(20_000).selectExpr(
            "id", "id % 5000 AS student", "id % 400 AS book"
        ),
        "people": spark.range(5000).selectExpr("id AS student", "id * 3 AS income"),
        "books": spark.range(400).selectExpr("id AS book", "id % 200 AS shelf"),
    }
    for name, df in tables.items():
        warehouse.catalog_table(name).create_from(df)

    def profile_joins():
        session = new_session(spark, CBO_CONF | NO_BROADCAST_CONF)
        loans, people, books = (
            session.table(f"{warehouse.database}.{name}") for name in tables
        )
        joined_df = (
            loans.join(people, "student").join(books, "book").filter("shelf = 3")
        )
        profile = profile_query(
            joined_df.agg(sort_array(collect_list(struct("id", "income", "book"))))
        )
        return profile, re.findall(r"Join \[(student|book)#", profile.plan)[-1]

    before, first_join_before = profile_joins()
    for name in tables:
        analyze(spark, f"{warehouse.database}.{name}")
    after, first_join_after = profile_joins()
    assert (first_join_before, first_join_after) == ("student", "book")
    assert after.result == before.result and len(after.result[0]) == 100
    assert after.rows_shuffled < before.rows_shuffled - 19_000

"""Collect statistics for Spark's cost-based optimiser and profile query execution."""

from collections.abc import Collection, Iterator, Mapping
from functools import partial
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import AtomicType

from cuadre.execution import run_concurrently
from cuadre.operators.rows import create_local_df
from cuadre.session import new_session

# Estimate filter and join cardinality from catalog statistics, and reorder joins by cost.
CBO_CONF = {
    "spark.sql.cbo.enabled": "true",
    "spark.sql.cbo.joinReorder.enabled": "true",
}
# Stop AQE from removing empty stages from the plan, which would also discard their scan metrics.
NO_EMPTY_PROPAGATION_CONF = {
    "spark.sql.adaptive.optimizer.excludedRules": (
        "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
    )
}

_HISTOGRAM_CONF = {"spark.sql.statistics.histogram.enabled": "true"}
_STATISTICS_SCHEMA = """
    table_name string, column_name string, row_count bigint, null_count bigint,
    distinct_estimate bigint, min_value string, max_value string
"""


class ExecutionProfile(NamedTuple):
    """A query's result, physical plan and row metrics.

    ``rows_read`` counts the rows scanned after data skipping but before filtering.
    """

    result: Row
    plan: str
    rows_read: int
    rows_shuffled: int


def analyze(spark: SparkSession, *tables: str, skewed: Collection[str] = ()) -> None:
    """Compute catalog statistics over all rows of ``tables``, scanning each column once.

    Array, map and struct columns are skipped because Spark keeps no statistics for them. Numeric
    and date columns in ``skewed`` are scanned again to build a histogram. Without one, the
    optimiser underestimates hot keys and may broadcast a third of a table.
    """
    histogram_session = new_session(spark, _HISTOGRAM_CONF) if skewed else spark

    def analyze_table(table: str) -> None:
        names = _get_analyzable_columns(spark, table)
        for session, is_skewed in ((spark, False), (histogram_session, True)):
            if columns := ", ".join(
                f"`{name}`" for name in names if (name in skewed) == is_skewed
            ):
                session.sql(
                    f"ANALYZE TABLE {table} COMPUTE STATISTICS FOR COLUMNS {columns}"
                )
        spark.catalog.refreshTable(table)

    run_concurrently(spark, [partial(analyze_table, table) for table in tables])


def get_catalog_statistics(spark: SparkSession, tables: Mapping[str, str]) -> DataFrame:
    """Return per-column catalog statistics, with nulls where they are unavailable.

    ``tables`` maps output labels to table names.
    """

    def parse_int(text: str | None) -> int | None:
        return int(text) if text else None

    def describe(target: str) -> dict[str, str]:
        rows = spark.sql(f"DESCRIBE TABLE EXTENDED {target}").collect()
        return {row[0]: row[1] for row in rows if row[1] != "NULL"}

    records = []
    for label, table in tables.items():
        num_rows = (
            describe(table)
            .get("Statistics", "")
            .partition(", ")[2]
            .removesuffix(" rows")
        )
        for column in _get_analyzable_columns(spark, table):
            stats = describe(f"{table} `{column}`")
            counts = map(
                parse_int,
                (num_rows, stats.get("num_nulls"), stats.get("distinct_count")),
            )
            records.append((label, column, *counts, stats.get("min"), stats.get("max")))
    return create_local_df(spark, records, _STATISTICS_SCHEMA)


def profile_query(summary_df: DataFrame) -> ExecutionProfile:
    """Run a single-row aggregate query and return its result, physical plan and row metrics."""
    (result,) = summary_df.collect()
    plan = summary_df._jdf.queryExecution().executedPlan()
    nodes = list(_steps(plan))

    def sum_metric(node_type: str, metric: str) -> int:
        return sum(
            node.metrics().apply(metric).value()
            for name, node in nodes
            if name == node_type
        )

    rows_read = sum_metric("FileSourceScanExec", "numOutputRows")
    rows_shuffled = sum_metric("ShuffleExchangeExec", "shuffleRecordsWritten")
    return ExecutionProfile(result, plan.toString(), rows_read, rows_shuffled)


def _get_analyzable_columns(spark: SparkSession, table: str) -> list[str]:
    return [
        f.name for f in spark.table(table).schema if isinstance(f.dataType, AtomicType)
    ]


def _steps(node: JavaObject) -> Iterator[tuple[str, JavaObject]]:
    """Yield ``(node_type, node)`` for each node in the final plan. Reused nodes appear once."""
    node_type = node.productPrefix()
    yield node_type, node
    if node_type == "AdaptiveSparkPlanExec":
        yield from _steps(node.executedPlan())
    elif node_type.endswith("QueryStageExec"):
        yield from _steps(node.plan())
    children = node.children()
    for index in range(children.size()):
        yield from _steps(children.apply(index))

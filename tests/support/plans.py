"""Helpers for inspecting Spark query plans and partition skew."""

import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from cuadre.sources.catalog import CatalogTable


def get_formatted_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string.

    Calls the JVM directly because capturing stdout is not thread-safe.
    """
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


@contextmanager
def plans_written() -> Iterator[list[str]]:
    """Capture the plan of every DataFrame written, inserted or checkpointed in the block.

    DataFrames that are only returned are not captured.
    """
    plans = []

    def capture_plan(method: Callable, df_arg_index: int) -> Callable:
        def wrapper(*args, **kwargs):
            plans.append(get_formatted_plan(args[df_arg_index]))
            return method(*args, **kwargs)

        return wrapper

    with (
        patch.object(
            DataFrameWriter, "__init__", capture_plan(DataFrameWriter.__init__, 1)
        ),
        patch.object(CatalogTable, "insert", capture_plan(CatalogTable.insert, 1)),
        patch.object(
            ClassicDataFrame, "checkpoint", capture_plan(ClassicDataFrame.checkpoint, 0)
        ),
    ):
        yield plans


def count_plan_operators(plans: Iterable[str], operator: str, substring: str) -> int:
    """Count plan operators of a given type, e.g. ``Exchange``, that reference a column or path."""
    sections = (section for plan in plans for section in set(plan.split("\n\n")))
    return sum(
        bool(re.match(rf"\s*\(\d+\) {operator}\b", s)) and substring in s
        for s in sections
    )


def max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)

"""Fault injection helpers that simulate a job crashing between writes."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from pyspark.sql import SparkSession

from cuadre.sources.versions import VersionStore


class Crash(Exception):
    pass


def reset_catalog(spark: SparkSession, database: str) -> None:
    """Drop a database's views, tables and functions to simulate a restart without a metastore."""
    for object_type in ("VIEW", "TABLE"):
        for _, name, is_temporary in spark.sql(
            f"SHOW {object_type}S IN {database}"
        ).collect():
            if not is_temporary:
                spark.sql(f"DROP {object_type} {database}.{name}")
    for (name,) in spark.sql(f"SHOW USER FUNCTIONS IN {database}").collect():
        if database in name:
            spark.sql(f"DROP FUNCTION {name}")


@contextmanager
def crash_on_write(table: str, *, after: int = 0) -> Iterator[None]:
    """Allow the first ``after`` writes to ``table``, then raise ``Crash`` on the rest."""
    original_next_path = VersionStore.next_path
    write_counter = count()

    def next_path_or_crash(store: VersionStore, **kwargs) -> str:
        if store.path.endswith(f"/{table}") and next(write_counter) >= after:
            raise Crash(table)
        return original_next_path(store, **kwargs)

    with patch.object(VersionStore, "next_path", next_path_or_crash):
        yield

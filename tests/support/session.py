"""Shared SparkSession and configuration overrides for tests."""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import cache

from pyspark.sql import SparkSession

from cuadre.session import build_session

# Disable automatic broadcast joins so small test tables use the same join strategies as large ones.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Disable AQE shuffle partition coalescing so tests can measure partition skew.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@cache
def local_session() -> SparkSession:
    spark = build_session(
        "cuadre-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Small memory pages and shared generated code make the many tiny jobs start faster.
            "spark.buffer.pageSize": "2m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="cuadre-tests-"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

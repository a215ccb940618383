"""Column-level profiling of input tables."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cuadre.operators.rows import union_all
from cuadre.operators.statistics import (
    compute_approx_profile,
    compute_exact_profile,
    find_heavy_hitters,
)
from cuadre.sources.inputs import Inputs
from cuadre.sources.warehouse import Warehouse

PROFILED_TABLES = ("trabajador", "est_civil", "comprobante", "asesoria")
LARGEST_TABLES = ("asesoria", "comprobante", "prestamo")
JOIN_KEYS = (
    "asesoria.cod_empresa",
    "asesoria.id_profesional",
    "comprobante.numrun_cli",
    "prestamo.libroid",
)


def profile_tables(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Store exact statistics for each column of the staff, history, sales and engagement tables."""
    statistics = compute_exact_profile(Inputs(spark, data_dir).tables(PROFILED_TABLES))
    return Warehouse(spark, output_dir).table("column_statistics").publish(statistics)


def approx_profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and nulls and estimate distinct values, in one scan of the largest tables."""
    return compute_approx_profile(Inputs(spark, data_dir).tables(LARGEST_TABLES))


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, *, share: Decimal = Decimal("0.01")
) -> DataFrame:
    """Find join key values that cause shuffle skew by exceeding ``share`` of their table's rows."""
    inputs = Inputs(spark, data_dir)
    return union_all(
        find_heavy_hitters(inputs.column(join_key, "key"), "key", share).select(
            lit(join_key).alias("key_column"), "*"
        )
        for join_key in JOIN_KEYS
    )

"""Test surrogate key inserts, validated reloads and interrupted rebuilds on synthetic data."""

from datetime import date, datetime
from decimal import Decimal
from unittest.mock import patch

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, nullif, udf
from pyspark.sql.types import StructType

from cuadre.jobs import JOBS
from cuadre.loading.conforming import conform_by_position
from cuadre.loading.constrained import load_table
from cuadre.loading.gate import reload_if_valid
from cuadre.loading.sequences import SurrogateKeyTable
from cuadre.operators.constraints import Check
from cuadre.operators.rows import create_local_df
from cuadre.sources.inputs import SchemaError
from cuadre.sources.partitions import PartitionedTable
from tests.support.compare import collect_tuples
from tests.support.crashes import Crash, reset_catalog
from tests.support.session import NO_COALESCE_CONF, configured
from tests.support.tables import write_tables


@pytest.fixture
def declared(spark):
    return StructType.fromDDL("pesos int, rate decimal(4,1), day date, code string")


def test_columns_are_conformed_by_position_regardless_of_name(spark, declared):
    typed_df = create_local_df(
        spark,
        [(Decimal("-2.5"), 0.25, datetime(2025, 2, 3, 23), 7)],
        "code decimal(3,1), day double, rate timestamp_ntz, pesos int",
    )
    strings_df = spark.sql(
        "SELECT ' 10.5 ' AS t, '' AS t, '03-02-2025' AS t, NULL AS t"
    )
    assert collect_tuples(conform_by_position(typed_df, declared)) == [
        (-3, Decimal("0.3"), date(2025, 2, 3), "7")
    ]
    assert collect_tuples(conform_by_position(strings_df, declared)) == [
        (11, None, date(2025, 2, 3), None)
    ]
    with pytest.raises(SchemaError, match="3 values"):
        conform_by_position(typed_df.drop("day"), declared)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_invalid_cast_fails_insert(spark, declared, ansi):
    invalid_values = {"pesos": "3000000000", "rate": "1000", "day": "'31/02/2025'"}
    for column, value in invalid_values.items():
        select_list = ", ".join(
            value if name == column else "NULL" for name in declared.names
        )
        with configured(spark, {"spark.sql.ansi.enabled": ansi}):
            with pytest.raises(SparkRuntimeException, match=f"{column} takes"):
                conform_by_position(
                    spark.sql(f"SELECT {select_list}"), declared
                ).collect()


def test_surrogate_keys_stay_gapless_across_failures_retries_and_restarts(
    spark, warehouse
):
    def open_table():
        return SurrogateKeyTable(warehouse, "t", "key", "n int", start=100, step=10)

    def insert_range(change_id, start, end):
        with configured(spark, NO_COALESCE_CONF):
            open_table().insert(
                spark.range(end - 1, start - 1, -1), ["n"], change=change_id
            )

    insert_range("none", 0, 0)
    insert_range("a", 0, 95)
    initial_files = set(open_table().read().inputFiles())
    with pytest.raises(SparkRuntimeException):
        insert_range("b", 2**31 - 5, 2**31 + 5)
    with patch.object(PartitionedTable, "commit", side_effect=Crash), pytest.raises(
        Crash
    ):
        insert_range("b", 95, 120)
    assert open_table().next_key() == 1050

    insert_range("b", 95, 120)
    insert_range("empty", 0, 0)
    reset_catalog(spark, warehouse.database)
    insert_range("c", 120, 130)
    insert_range("b", 95, 120)
    assert sorted(collect_tuples(open_table().read())) == [
        (100 + 10 * n, n) for n in range(130)
    ]
    assert initial_files < set(open_table().read().inputFiles())


def test_incremental_run_assigns_keys_only_to_new_batch(spark, tmp_path, warehouse):
    def make_line(line_number, batch_id, fee):
        raw_fields = {
            "honorario": fee,
            "inicio_asesoria": "01/02/2025",
            "fin_asesoria": "03022025",
        }
        return {
            "linea": line_number,
            "lote": batch_id,
            "id_profesional": 1,
            "cod_empresa": 2,
            **raw_fields,
        }

    def run_load(*lines):
        existing_rows = [
            {"inicio_asesoria": date(2024, 1, 1), "honorario": fee} for fee in (None, 3)
        ]
        data_dir = write_tables(
            tmp_path / "data", asesoria=existing_rows, asesoria_carga=lines
        )
        result_df = JOBS["append_with_sequence"](
            spark, data_dir, output_dir=warehouse.root
        )
        return sorted(
            collect_tuples(
                result_df.select("engagement_id", "honorario", "lote", "linea")
            )
        )

    lines = [
        make_line(1, 2, "7.5"),
        make_line(9, 1, "8"),
        make_line(4, 1, "eight"),
        make_line(3, 1, "8"),
    ]
    initial_rows = [(5, 3, None, None), (10, None, None, None)]
    initial_rows += [(15, 8, 1, 3), (20, 8, 1, 9), (25, 8, 2, 1)]
    assert run_load(*lines) == initial_rows
    assert run_load(*lines, make_line(2, 3, "-1")) == [*initial_rows, (30, -1, 3, 2)]
    quarantined_df = warehouse.table("engagement_register_quarantine").read()
    assert collect_tuples(quarantined_df.select("linea", "honorario")) == [(4, "eight")]


def test_reload_counts_violations_in_one_scan_and_never_publishes_invalid_data(
    spark, warehouse
):
    table = warehouse.catalog_table("t")
    rows_read = spark.sparkContext.accumulator(0)
    table.create_from(spark.range(2))
    checks = [
        Check("small", col("id") < 7),
        Check("even", nullif("id", lit(9)) % 2 == 0),
    ]
    count_rows_udf = udf(lambda n: rows_read.add(1) or n, "bigint").asNondeterministic()

    result = reload_if_valid(
        table, spark.range(10).select(count_rows_udf("id").alias("id")), checks
    )
    assert result[:2] == (10, {"small": 3, "even": 4}) and not result.published
    assert rows_read.value == spark.read.parquet(result.folder).count() == 10
    with pytest.raises(SparkRuntimeException):
        failing_df = spark.range(8).selectExpr(
            "if(id < 7, 0L, raise_error('stop')) AS id"
        )
        reload_if_valid(table, failing_df, checks)
    assert table.read().count() == warehouse.table("t").read().count() == 2

    assert reload_if_valid(table, spark.range(0, 7, 2), checks).published
    assert (
        spark.newSession().table(table.name).count()
        == warehouse.table("t").read().count()
        == 4
    )
    assert (
        reload_if_valid(table, spark.range(5).filter("false"), checks).rows_offered == 0
    )
    assert table.read().isEmpty()


def test_sales_validation_rules_at_boundary_values(spark, tmp_path):
    base_sale = {
        "fecha": date(2024, 12, 31),
        "total": 10,
        "numrun_cli": 1,
        "numrut_t": 1,
    }
    sales = [
        base_sale | {"estado": "", "neto": -9_999_999},
        base_sale | {"fecha": date(2025, 1, 1), "estado": "PA"},
        base_sale | {"estado": "pa", "iva": 10_000_000},
        base_sale | {"total": None, "neto": -(2**31)},
    ]
    log_df = JOBS["gated_reload"](
        spark, write_tables(tmp_path / "data", comprobante=sales)
    )
    assert sorted(collect_tuples(log_df)) == [
        *[(1, rule, 1, 0, True, 1, 10) for rule in ("digits", "required", "status")],
        (2, "digits", 4, 2, False, 1, 10),
        (2, "required", 4, 1, False, 1, 10),
        (2, "status", 4, 1, False, 1, 10),
        *[(3, rule, 2, 0, True, 2, 20) for rule in ("digits", "required", "status")],
    ]


def test_table_is_readable_after_every_rebuild_statement(spark, warehouse):
    load_table(warehouse, "t", spark.range(2))
    table_name = f"{warehouse.database}.t"
    original_sql = spark.sql
    row_counts = []

    def run_sql_and_record_count(statement):
        result_df = original_sql(statement)
        row_counts.append(spark.newSession().table(table_name).count())
        return result_df

    with patch.object(spark, "sql", run_sql_and_record_count):
        load_table(warehouse, "t", spark.range(9), [Check("small", col("id") < 5)])
    assert row_counts == sorted(row_counts) and set(row_counts) == {2, 5}

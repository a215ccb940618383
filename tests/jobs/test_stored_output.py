"""Tests for the contents and layout of the tables and files that jobs write to disk."""

from datetime import date
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cuadre.jobs import JOBS
from cuadre.sources.inputs import Inputs
from cuadre.sources.planning import get_catalog_statistics
from tests.support.compare import bag
from tests.support.plans import get_formatted_plan
from tests.support.session import NO_COALESCE_CONF, configured
from tests.support.tables import write_tables


@pytest.fixture
def run(spark, sample_data, output_dir):
    with configured(spark, NO_COALESCE_CONF):
        yield lambda name: JOBS[name](spark, sample_data, output_dir=output_dir)


@pytest.fixture
def inputs(spark, sample_data):
    return Inputs(spark, sample_data)


def assert_file_ranges_do_not_overlap(table_dir, column):
    files = sorted(table_dir.glob("*/*.parquet"))
    values = [
        v for f in files for v in pq.read_table(f)[column].to_pylist() if v is not None
    ]
    assert len(files) > 1
    assert all(previous <= current for previous, current in pairwise(values))


def test_cluster_loans_preserves_rows_and_sorts_files(
    run, inputs, warehouse, output_dir
):
    run("cluster_loans")
    layouts = [
        ("loans_by_due_date", "fecha_termino", inputs.loans),
        ("loans_by_student", "alumnoid", inputs.loans),
        ("loans_by_book", "libroid", inputs.loans),
        ("students_by_course", "carreraid", inputs.people),
    ]
    for table, column, source_df in layouts:
        assert bag(warehouse.table(table).read()) == bag(source_df)
        assert_file_ranges_do_not_overlap(Path(output_dir, table), column)


def test_case_insensitive_lookup_pushes_down_filter(run, output_dir):
    assert "EqualTo(search_key,ROMERO)" in get_formatted_plan(
        run("surname_lookup_ignore_case")
    )
    assert_file_ranges_do_not_overlap(
        Path(output_dir, "staff_by_first_surname"), "search_key"
    )


def test_exported_files_are_sorted_and_include_headers(run, inputs, output_dir):
    run("export_sorted_invoices")
    files = [
        f.read_text("utf-8").splitlines()
        for f in sorted(Path(output_dir).rglob("*.csv"))
    ]
    row_numbers = [int(line.split(";")[0]) for lines in files for line in lines[1:]]
    assert len(files) > 1
    assert {lines[0] for lines in files} == {
        "N°;N° Factura;Fecha Emisión;Monto Neto;Total Factura"
    }
    assert row_numbers == list(range(1, inputs.invoices.count() + 1))


def test_rented_properties_table_matches_summary_count(run, warehouse):
    rented_count = run("rental_occupancy").agg(F.sum("properties_let")).first()[0]
    rented_df = warehouse.table("let_properties").read().orderBy("nro_propiedad")
    assert [row.line_no for row in rented_df.collect()] == list(
        range(1, rented_count + 1)
    )


def test_quarantined_lines_preserve_raw_text(run, inputs, warehouse):
    quarantined_df = run("load_engagements").filter("outcome = 'quarantined'")
    raw_df = inputs.engagement_lines
    stored_df = warehouse.table("typed_lines_quarantine").read().select(raw_df.columns)
    assert bag(stored_df) == bag(raw_df.join(quarantined_df, "linea", "left_semi"))


def test_schema_rebuild_preserves_all_rows_and_computes_statistics(
    spark, awkward_data, warehouse
):
    report_df = JOBS["rebuild_staff_schema"](
        spark, awkward_data, output_dir=warehouse.root
    )
    schema = warehouse.schema("ticket_sales")
    loaded_df = spark.table(f"{schema.database}.tickets_concierto")
    rejected_df = spark.table(f"{schema.database}.tickets_concierto_refused")
    assert bag(loaded_df.union(rejected_df.drop("reason"))) == bag(
        Inputs(spark, awkward_data).tickets
    )
    assert {row.reason for row in rejected_df.collect()} == {
        "unknown_numrut_t",
        "missing",
    }

    row_counts_df = (
        schema.table("column_statistics")
        .read()
        .select("table_name", "row_count")
        .distinct()
    )
    assert bag(row_counts_df) == bag(report_df.select("table_name", "rows_loaded"))
    catalog_stats_df = get_catalog_statistics(
        spark, {"tickets": f"{schema.database}.tickets_concierto"}
    )
    assert {row.row_count for row in catalog_stats_df.collect()} == {loaded_df.count()}


def test_relink_products_rewrites_only_affected_key_range(run):
    versions = [Path(file).parts[-3] for file in run("relink_products").inputFiles()]
    assert sorted(versions) == ["00000001.full"] * 7 + ["00000002.swap"]


def test_fee_summary_refresh_rewrites_only_affected_partitions(
    spark, tmp_path, output_dir
):
    def make_engagement_row(start_month, end_month):
        start = date(2025, start_month, 1)
        end = date(2025, end_month, 9)
        return {"cod_empresa": 1, "inicio_asesoria": start, "fin_asesoria": end}

    engagements = [
        make_engagement_row(1, 2),
        make_engagement_row(1, 7),
        make_engagement_row(6, 7),
        make_engagement_row(1, 9),
    ]
    data_dir = write_tables(tmp_path / "data", asesoria=engagements)
    summary_df = JOBS["fee_summary_backfill"](spark, data_dir, output_dir=output_dir)
    assert sorted(Path(file).parts[-3:-1] for file in summary_df.inputFiles()) == [
        ("00000001.full", "fee_month=2025-02-01"),
        ("00000001.full", "fee_month=2025-09-01"),
        ("00000002.swap", "fee_month=2025-07-01"),
    ]

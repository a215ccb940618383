"""Tests for jobs that share an output directory, across run orders and dates. Data is synthetic."""

import re
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import input_file_name

from cuadre.jobs import JOBS
from cuadre.loading.engagements import get_engagements_table
from cuadre.operators import skew
from cuadre.sources import sizing
from cuadre.sources.inputs import DataFolder
from cuadre.sources.views import AliasInUseError
from cuadre.sources.warehouse import Warehouse
from tests.support.compare import bag, collect_tuples
from tests.support.crashes import Crash, crash_on_write
from tests.support.plans import get_formatted_plan, plans_written
from tests.support.rows import code, make_company, make_engagement, make_worker
from tests.support.tables import write_parquet_file, write_tables

JANUARY = date(2024, 1, 20)
MARCH = date(2024, 3, 20)


@pytest.fixture
def run(spark, output_dir):
    return lambda name, data, **kwargs: JOBS[name](
        spark, data, output_dir=output_dir, **kwargs
    )


@pytest.fixture
def one_professional(tmp_path):
    """Write input data for one professional with raises of 15% in January and 10% in March.

    Rounding makes the order matter: the salary goes 104, 120, 132, or 104, 114, 131 if reversed.
    """
    engagements = [
        make_engagement(1, 1, 1_000_000, JANUARY),
        make_engagement(1, 1, 5, MARCH),
    ]
    return write_tables(
        tmp_path / "data", trabajador=[make_worker(1, sueldo=104)], asesoria=engagements
    )


def make_line(line_number, fee, start, end="20/03/2024"):
    raw_fields = {"honorario": fee, "inicio_asesoria": start, "fin_asesoria": end}
    metadata = {"linea": line_number, "lote": 1, "recibido": datetime(2025, 7, 1)}
    return {"id_profesional": 1, "cod_empresa": 1, **metadata, **raw_fields}


def appendable_table(tmp_path, **tables):
    """Return a data directory and a function that writes a file to its engagements table."""
    data_dir = write_tables(tmp_path / "data", **tables)
    table_dir = Path(data_dir, "asesoria.parquet")
    table_dir.unlink()
    return data_dir, lambda name, *rows: write_parquet_file(
        table_dir / f"{name}.parquet", "asesoria", rows
    )


def test_consulting_close_resumes_on_later_run_date(run, one_professional):
    with crash_on_write("salaries_after"), pytest.raises(Crash):
        run("consulting_close", one_professional)
    resumed_df = run("consulting_close", one_professional, run_date=date(2025, 7, 16))
    assert collect_tuples(resumed_df) == [(1, 5, 104, 114)]
    run("consulting_close", one_professional, run_date=date(2026, 7, 15))
    assert collect_tuples(run("consulting_close", one_professional)) == [
        (1, 5, 104, 114)
    ]


@pytest.fixture(params=["input staff", "stored staff"])
def later_data(request, one_professional, warehouse):
    path_overrides = (
        {"trabajador": warehouse.path("staff")}
        if request.param == "stored staff"
        else {}
    )
    return DataFolder(one_professional, **path_overrides)


@pytest.mark.parametrize(
    "earlier", ["salary_adjustment", "compound_salary_adjustments"]
)
def test_consulting_close_reports_raise_applied_by_another_job(
    run, one_professional, later_data, earlier
):
    run(earlier, one_professional)
    assert collect_tuples(run("consulting_close", later_data)) == [(1, 5, 104, 114)]


@pytest.mark.parametrize("earlier", ["salary_adjustment", "consulting_close"])
def test_raises_compound_chronologically_when_later_month_was_applied_first(
    run, one_professional, later_data, earlier
):
    run(earlier, one_professional)
    assert collect_tuples(run("salary_adjustment", later_data)) == [(1, 1, 114)]
    for _ in range(2):
        assert collect_tuples(run("compound_salary_adjustments", later_data)) == [
            (1, 104, 2, 132)
        ]
    assert collect_tuples(run("salary_adjustment", later_data)) == [(1, 1, 132)]


def test_report_on_warehouse_staff_table_reflects_raise(
    spark, run, one_professional, warehouse
):
    run("salary_adjustment", one_professional)
    data_folder = DataFolder(one_professional, trabajador=warehouse.path("staff"))
    assert collect_tuples(JOBS["fee_salary_snapshot"](spark, data_folder)) == [
        (5, 1, 1, 114)
    ]


@pytest.mark.parametrize(
    ("layout", "table", "copy", "report"),
    [
        (
            "cluster_engagements",
            "asesoria",
            "engagements_by_company",
            "advised_company_tiers",
        ),
        ("cluster_loans", "prestamo", "loans_by_due_date", "late_return_fines"),
    ],
)
def test_reports_on_clustered_tables_push_down_filters_and_return_same_rows(
    spark, run, sample_data, warehouse, layout, table, copy, report
):
    run(layout, sample_data)
    expected = bag(JOBS[report](spark, sample_data))
    result_df = run(report, DataFolder(sample_data, **{table: warehouse.path(copy)}))
    assert re.search(
        r"GreaterThanOrEqual\((fin_asesoria|fecha_termino)",
        get_formatted_plan(result_df),
    )
    assert any(copy in file for file in result_df.inputFiles())
    assert bag(result_df) == expected


@pytest.mark.parametrize("name", ["surname_lookup", "surname_lookup_ignore_case"])
def test_lookup_writes_only_when_staff_table_changes(run, tmp_path, name):
    staff = [make_worker(n, appaterno="Paz", apmaterno="Paz") for n in (1, 2)]
    data_dir = write_tables(tmp_path / "data", trabajador=staff[:1])
    run(name, data_dir, surname="Other")
    with plans_written() as write_plans:
        assert run(name, data_dir, surname="Paz").count() == 1
    assert write_plans == []
    assert (
        run(
            name, write_tables(tmp_path / "data", trabajador=staff), surname="Paz"
        ).count()
        == 2
    )


def test_view_reads_new_files_and_can_be_restored_after_catalog_loss(
    spark, run, tmp_path, warehouse
):
    data_dir, write_batch = appendable_table(
        tmp_path, empresa=[make_company(1), make_company(2)]
    )
    last_year = MARCH.replace(year=date.today().year - 1)
    write_batch("a", make_engagement(1, 1, 5, last_year))
    assert run("advised_company_tiers", data_dir, run_date=date.today()).count() == 1
    view_name = warehouse.views.public_name("advised_company_tiers")
    write_batch("b", make_engagement(1, 2, 5, last_year))
    assert (
        spark.table(view_name).count()
        == spark.newSession().table(view_name).count()
        == 2
    )

    for view in ("advised_company_tiers", "companies", "engagements"):
        spark.sql(f"DROP VIEW {warehouse.views.public_name(view)}")
    Warehouse(spark, warehouse.root).views.restore()
    assert spark.table(view_name).count() == 2


def test_fee_summary_handles_late_arriving_rows_and_overwritten_files(run, tmp_path):
    data_dir, write_batch = appendable_table(tmp_path)

    def backfill_monthly_counts():
        return {
            row.fee_month.month: row.jobs
            for row in run("fee_summary_backfill", data_dir).collect()
        }

    write_batch("a", make_engagement(1, 1, 5, JANUARY), make_engagement(1, 1, 5, MARCH))
    assert backfill_monthly_counts() == {1: 1, 3: 1}
    write_batch("b", make_engagement(2, 1, 5, MARCH))
    assert backfill_monthly_counts() == backfill_monthly_counts() == {1: 1, 3: 2}
    assert len(list(tmp_path.glob("output/company_fees/*/fee_month=2024-01-01"))) == 1
    write_batch("a")
    assert backfill_monthly_counts() == {3: 1}


def test_loads_rewrite_only_affected_partitions_of_shared_engagements_table(
    run, tmp_path
):
    def write_batch(*lines):
        parent_tables = {"trabajador": [make_worker(1)], "empresa": [make_company(1)]}
        existing_rows = [
            make_engagement(1, 1, 5, MARCH, start=day)
            for day in (JANUARY, MARCH, MARCH)
        ]
        return write_tables(
            tmp_path / "data",
            asesoria=existing_rows,
            asesoria_carga=lines,
            **parent_tables,
        )

    def collect_changes(df):
        return sorted(
            (r.inicio_asesoria.month, r.honorario, r.change_kind) for r in df.collect()
        )

    first_upsert_df = run(
        "upsert_engagements",
        write_batch(make_line(1, "6", "20/01/2024"), make_line(2, "7", "20012024")),
    )
    assert collect_changes(first_upsert_df) == [
        (1, 7, "updated"),
        (3, 5, "kept"),
        (3, 5, "kept"),
    ]
    loaded_df = run(
        "load_with_constraints", write_batch(make_line(1, "8", "01/02/2024"))
    )
    assert collect_tuples(loaded_df) == [(1, "loaded")]
    second_upsert_df = run(
        "upsert_engagements",
        write_batch(make_line(1, "9", "20/03/2024"), make_line(2, "1", "01/04/2024")),
    )
    assert collect_changes(second_upsert_df) == [
        (1, 7, "kept"),
        (2, 8, "kept"),
        (3, 9, "updated"),
        (4, 1, "inserted"),
    ]
    (unchanged_file,) = set(first_upsert_df.inputFiles()) & set(
        second_upsert_df.inputFiles()
    )
    assert "start_month=2024-01-01" in unchanged_file


def test_warehouse_refresh_is_idempotent_across_restarts(run, tmp_path, warehouse):
    loan = {
        "prestamoid": 1,
        "libroid": 1,
        "alumnoid": 1,
        "fecha_termino": date(2023, 5, 1),
    }
    data_dir = write_tables(
        tmp_path / "data",
        catalogo=[
            code("categoria", 1, "CAJERO"),
            code("escolaridad", 1, porcentaje=Decimal(2)),
            code("carrera", 1),
        ],
        trabajador=[
            make_worker(
                1, apmaterno="PEREZ", sueldo=1000, id_categoria=1, id_escolaridad=1
            )
        ],
        persona=[{"numrun": 1, "numrut_t": 1, "carreraid": 1}],
        empresa=[make_company(1, iva_declarado=Decimal(700))],
        producto=[{"codproducto": 1, "vunitario": 100}],
        prestamo=[{**loan, "fecha_entrega": date(2023, 5, day)} for day in (2, 3)],
        asesoria=[make_engagement(1, 1, 100_000, MARCH)] * 5,
        # A sixth engagement triggers a 1% refund and brings total fees into the higher raise tier.
        asesoria_carga=[make_line(1, "500000", "01/02/2024")],
    )
    with crash_on_write("refresh_log", after=2), pytest.raises(Crash):
        run("warehouse_refresh", data_dir)

    stages = ("loaded", "merged", "raised", "repaired")
    expected = {
        "advised_company_tiers": [(1, 0), (1, 7), (1, 7), (1, 7)],
        "education_raises": [(1, 1020), (1, 1020), (1, 1173), (1, 1173)],
        "late_return_fines": [(2, 9), (2, 9), (2, 9), (1, 6)],
        "fee_salary_snapshot": [(1, 1000), (1, 1000), (1, 1150), (1, 1150)],
        "surname_lookup": [(1, 1000), (1, 1000), (1, 1150), (1, 1150)],
    }
    for day in (date(2025, 7, 15), date(2025, 7, 15), date(2025, 7, 16)):
        assert sorted(
            collect_tuples(run("warehouse_refresh", data_dir, run_date=day))
        ) == sorted(
            (stage, report, *metrics)
            for report, stage_metrics in expected.items()
            for stage, metrics in zip(stages, stage_metrics)
        )
        Path(data_dir, "asesoria_carga.parquet").touch()

    with pytest.raises(AliasInUseError):
        run("late_return_fines", data_dir)
    assert warehouse.views.read("late_return_fines", date(2025, 7, 15)).count() == 1


def test_warehouse_refresh_splits_skewed_month_across_tasks(
    run, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr(sizing, "TASK_ROWS", 20)
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 10)
    data_dir = write_tables(
        tmp_path / "data",
        trabajador=[make_worker(1, sueldo=1000)],
        asesoria=[
            make_engagement(1, company_id, 1, MARCH) for company_id in range(200)
        ],
        asesoria_carga=[
            make_line(n, "10000", "01/01/2024") | {"cod_empresa": n}
            for n in range(150, 250)
        ],
    )
    assert ("raised", "fee_salary_snapshot", 1, 1150) in collect_tuples(
        run("warehouse_refresh", data_dir)
    )
    merged_df = get_engagements_table(warehouse).read()
    change_counts = bag(merged_df.select("change_kind"))
    assert change_counts == {("kept",): 150, ("updated",): 50, ("inserted",): 50}
    assert max(bag(merged_df.select(input_file_name())).values()) <= 30


def test_warehouse_refresh_reports_every_stage_for_empty_tables(run, empty_data):
    assert [row[2:] for row in run("warehouse_refresh", empty_data).collect()] == [
        (0, 0)
    ] * 20

import re
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from cuadre.cli import main
from cuadre.jobs import JOBS, STREAMS
from cuadre.parameters import parse_job_arguments, get_job_parameters
from tests.support.tables import write_parquet_file


@pytest.fixture
def cuadre(spark, awkward_data, output_dir):
    return lambda *args: main([*args, "--data", awkward_data, "--output", output_dir])


def test_list_describes_every_job(capsys):
    main(["list"])
    listing = capsys.readouterr().out
    assert all(name in listing for name in [*JOBS, *STREAMS])
    assert (
        "product_stock_alerts exchange_rate=947.35 low_stock=40 high_stock=60"
        in listing
    )


def test_every_job_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert sorted(re.findall(r"^\| `(\w+)`", guide, re.MULTILINE)) == sorted(
        [*JOBS, *STREAMS]
    )


def test_run_prints_and_saves_a_result(cuadre, warehouse, capsys):
    cuadre(
        "run", "invoice_analysis", "--run-date", "2023-05-05", "--save-as", "invoices"
    )
    assert "de Enero" in capsys.readouterr().out
    assert {row.issue_year for row in warehouse.table("invoices").read().collect()} == {
        2022
    }


def test_view_over_bound_table_persists_across_commands(cuadre, output_dir, capsys):
    cuadre("run", "dedupe_loans")
    cuadre(
        "run",
        "late_return_fines",
        "--bind",
        "prestamo=loans",
        "--run-date",
        "2025-07-15",
    )
    capsys.readouterr()
    view_args = ["view", "late_return_fines", "--output", output_dir]
    main([*view_args, "--on", "2025-07-15", "--show", "1000"])
    loan_ids = re.findall(r"^\|(\d+) *\|", capsys.readouterr().out, re.MULTILINE)
    assert len(loan_ids) == len(set(loan_ids)) > 0

    with pytest.raises(SystemExit, match="2"):
        cuadre("run", "late_return_fines")
    assert "drop those views" in capsys.readouterr().err
    main([*view_args, "--drop"])
    cuadre("run", "late_return_fines")


def test_reports_prints_the_run_log(cuadre, capsys):
    cuadre(
        "reports", "salary_by_category_branch", "--set", "salary_floor=9.000.000.000"
    )
    assert f"|salary_by_category_branch|{date.today()}|0 " in capsys.readouterr().out


def test_stream_processes_inbox_files(cuadre, tmp_path, capsys):
    loan = {"prestamoid": 1, "libroid": 7, "fecha_termino": date(2030, 1, 1)}
    write_parquet_file(tmp_path / "inbox" / "a.parquet", "prestamo", [loan])
    cuadre(
        "stream",
        "open_loans",
        "--inbox",
        str(tmp_path / "inbox"),
        "--run-date",
        "2030-01-02",
    )
    assert "|7|1|1|2030-01-01|" in capsys.readouterr().out.replace(" ", "")


@pytest.mark.parametrize(
    "words, complaint",
    [
        (["run", "nonsense"], "invalid choice"),
        (["run", "assign_sequence", "--set", "step"], "not NAME=VALUE"),
        (
            ["run", "assign_sequence", "--set", "step=two"],
            "step: 'two' is not a whole number",
        ),
        (["run", "card_instalment_schedule", "--set", "instalments=0"], "at least 1"),
        (["run", "approx_heavy_keys", "--set", "share=0"], "share must be"),
        (["run", "consulting_close", "--set", "restart_after=lunch"], "unknown stage"),
        (
            ["run", "worker_directory", "--bind", "workers=staff"],
            "unknown input tables",
        ),
        (
            ["run", "worker_directory", "--bind", "trabajador=staff"],
            "nothing has been stored",
        ),
        (["reports", "dedupe_loans"], "unknown reports"),
    ],
)
def test_invalid_arguments_exit_with_error_message(cuadre, capsys, words, complaint):
    with pytest.raises(SystemExit, match="2"):
        cuadre(*words)
    assert complaint in capsys.readouterr().err


def test_run_rejects_input_table_with_missing_columns(
    spark, tmp_path, output_dir, capsys
):
    write_parquet_file(tmp_path / "persona.parquet", "tarjeta", [])
    with pytest.raises(SystemExit, match="2"):
        main(["run", "check_not_null", "--data", str(tmp_path), "--output", output_dir])
    assert "persona.dvrun should be string but is missing" in capsys.readouterr().err


@pytest.mark.parametrize("name", JOBS)
def test_parameter_defaults_can_be_parsed_from_strings(name):
    job = JOBS[name]
    defaults = {
        p.name: "" if p.default is None else str(p.default)
        for p in get_job_parameters(job)
    }
    assert set(defaults) <= set(
        parse_job_arguments([job], defaults, "2025-07-15", "out")[job]
    )


def test_arguments_are_converted_to_declared_types():
    jobs = [JOBS["product_stock_alerts"], JOBS["surname_lookup"]]
    values = {"exchange_rate": "947,5", "low_stock": "1.000", "surname": ""}
    assert list(parse_job_arguments(jobs, values, "2025-07-15", "out").values()) == [
        {"exchange_rate": Decimal("947.5"), "low_stock": 1000},
        {"surname": None, "output_dir": "out"},
    ]

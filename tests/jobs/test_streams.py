"""Compare each stream's output with a pure Python reference computed over the full dataset.

Rows arrive in random order, in three batches. The stream restarts for each batch, and a crash is
simulated after the second is written so that Spark replays that micro-batch.
"""

import os
import random
import re
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from functools import partialmethod
from unittest.mock import Mock, patch

import pytest
from pyspark.errors import StreamingQueryException

from cuadre.jobs import STREAMS
from cuadre.sources.inputs import Inputs
from cuadre.streaming.engagements import LineIntake, SectorFees
from cuadre.streaming.loans import OpenLoans
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import bag, collect_tuples
from tests.support.crashes import Crash, crash_on_write
from tests.support.plans import get_formatted_plan
from tests.support.session import configured
from tests.support.tables import write_parquet_file

TABLES = generate_edge_case_tables(seed=1)


def round_half_up(amount):
    return int(Decimal(amount).to_integral_value(ROUND_HALF_UP))


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups.items()


def column_map(table, key_column, value_column):
    return {row[key_column]: row[value_column] for row in TABLES[table]}


def get_code_lookup(code_table, value_column):
    return {
        row["codigo"]: row[value_column]
        for row in TABLES["catalogo"]
        if row["tabla"] == code_table
    }


def parse_fee(text):
    return (
        round_half_up(text)
        if re.fullmatch(r" *-?[0-9]{1,12}(\.[0-9]+)? *", text or "")
        else None
    )


def parse_date(text):
    digits = re.sub("[^0-9]", "", text or "")
    try:
        parsed_date = datetime.strptime(digits, "%d%m%Y").date()
    except ValueError:
        return None
    return parsed_date if len(digits) == 8 and parsed_date.year >= 1900 else None


def typed(line):
    start = parse_date(line["inicio_asesoria"])
    end = parse_date(line["fin_asesoria"])
    ids = line["id_profesional"], line["cod_empresa"]
    return *ids, start, line["linea"], parse_fee(line["honorario"]), end


def line_intake():
    dated_lines = (
        (line["recibido"].date(), typed(line)) for line in TABLES["asesoria_carga"]
    )
    for received_date, lines in group_by_key(dated_lines):
        valid_fees = [
            line[4] for line in lines if None not in line and line[4] <= 1_000_000
        ]
        yield received_date, len(valid_fees), len(lines) - len(valid_fees), sum(
            valid_fees
        )


def latest_engagements():
    sorted_lines = sorted(
        TABLES["asesoria_carga"], key=lambda line: (line["recibido"], line["linea"])
    )
    return {
        line[:3]: line for line in map(typed, sorted_lines) if None not in line
    }.values()


def sector_fees():
    sector_by_company = column_map("empresa", "cod_empresa", "cod_sector")
    distinct_rows = {tuple(row.values()) for row in TABLES["asesoria"]}
    keyed_fees = (
        ((end.replace(day=1), sector_by_company[company]), fee or 0)
        for _, company, fee, _, end in distinct_rows
        if end and company in sector_by_company
    )
    for key, fees in group_by_key(keyed_fees):
        mean = round_half_up(Decimal(sum(fees)) / len(fees))
        yield *key, len(fees), sum(fees), mean, min(fees), max(fees)


def cashier_totals():
    category_by_worker = column_map("trabajador", "numrut", "id_categoria")
    category_names = get_code_lookup("categoria", "nombre")
    keyed_tickets = (
        (row["numrut_t"], row)
        for row in TABLES["comprobante"]
        if row["tipo"] == "TICKET"
    )
    for seller, tickets in group_by_key(keyed_tickets):
        amounts = [ticket["total"] or 0 for ticket in tickets]
        commission = sum(ticket["valor_comision"] or 0 for ticket in tickets)
        bonus_pcts = [
            7 if amount > 100_000 else 5 if amount > 50_000 else 0 for amount in amounts
        ]
        bonus = sum(
            round_half_up(Decimal(amount * pct) / 100)
            for amount, pct in zip(amounts, bonus_pcts)
        )
        if (
            category_names.get(category_by_worker.get(seller), "").upper() == "CAJERO"
            and sum(amounts) > 50_000
        ):
            yield seller, len(tickets), sum(amounts), commission, bonus


def open_loans():
    keyed_loans = (
        ((row["libroid"], row["prestamoid"]), row) for row in TABLES["prestamo"]
    )
    unreturned_loans = (
        (book, max(filter(None, (row["fecha_termino"] for row in rows)), default=None))
        for (book, _), rows in group_by_key(keyed_loans)
        if book is not None and not any(row["fecha_entrega"] for row in rows)
    )
    for book, due_dates in group_by_key(unreturned_loans):
        non_null_dates = list(filter(None, due_dates))
        overdue_count = sum(due_date < date(2025, 7, 15) for due_date in non_null_dates)
        yield book, len(due_dates), overdue_count, min(non_null_dates, default=None)


def fine_ledger():
    price_by_book = column_map("producto", "codproducto", "vunitario")
    course_by_student = column_map("persona", "numrun", "carreraid")
    rebate_by_course = get_code_lookup("carrera", "porcentaje")
    dedup_columns = (
        "prestamoid",
        "alumnoid",
        "libroid",
        "fecha_termino",
        "fecha_entrega",
    )
    for record in {
        tuple(row[column] for column in dedup_columns) for row in TABLES["prestamo"]
    }:
        _, student, book, due_date, return_date = record
        if (
            due_date
            and return_date
            and return_date > due_date
            and book in price_by_book
            and course_by_student.get(student) in rebate_by_course
        ):
            days_late = (return_date - due_date).days
            price = price_by_book[book]
            net_daily_rate = Decimal("0.0003") * (
                100 - (rebate_by_course[course_by_student[student]] or 0)
            )
            yield *record, days_late, (
                None
                if price is None
                else round_half_up(price * days_late * net_daily_rate)
            )


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def inputs(spark, awkward_data):
    return Inputs(spark, awkward_data)


@pytest.mark.parametrize(
    "expected",
    [
        line_intake,
        latest_engagements,
        sector_fees,
        cashier_totals,
        open_loans,
        fine_ledger,
    ],
)
def test_stream_matches_reference_after_restarts_and_batch_replay(
    inputs, warehouse, tmp_path, expected
):
    stream_cls = STREAMS[expected.__name__]
    source_dir = tmp_path / "inbox"
    rows = random.Random(5).sample(
        TABLES[stream_cls.source], len(TABLES[stream_cls.source])
    )

    if stream_cls is OpenLoans:

        class FixedDateOpenLoansStream(OpenLoans):
            __init__ = partialmethod(OpenLoans.__init__, run_date=date(2025, 7, 15))

        stream_cls = FixedDateOpenLoansStream

    write_parquet_file(source_dir / "a.parquet", stream_cls.source, rows[0::3])
    stream_cls(inputs, warehouse).catch_up(str(source_dir))
    assert not stream_cls(inputs, warehouse).result().isEmpty()

    write_parquet_file(source_dir / "b.parquet", stream_cls.source, rows[1::3])
    stream_cls(inputs, warehouse).catch_up(str(source_dir))
    # Delete the batch's commit from the checkpoint to simulate a mid-batch crash.
    commits_dir = tmp_path / "output" / "checkpoints" / stream_cls.name / "commits"
    (commits_dir / "1").unlink()
    (commits_dir / ".1.crc").unlink()

    # The last file is in a subdirectory, with a modification time years older than the others.
    write_parquet_file(source_dir / "late" / "c.parquet", stream_cls.source, rows[2::3])
    os.utime(source_dir / "late" / "c.parquet", (10**9, 10**9))
    stream_cls(inputs, warehouse).catch_up(str(source_dir))
    assert bag(stream_cls(inputs, warehouse).result()) == Counter(expected())


def test_closed_loan_stays_closed_after_partial_batch_write(
    inputs, warehouse, tmp_path
):
    source_dir = tmp_path / "inbox"

    def ingest_loan(filename, **dates):
        write_parquet_file(
            source_dir / filename,
            "prestamo",
            [{"prestamoid": 1, "libroid": 7, **dates}],
        )
        OpenLoans(inputs, warehouse).catch_up(str(source_dir))
        return collect_tuples(OpenLoans(inputs, warehouse).result())

    assert ingest_loan("lent.parquet") == [(7, 1, 0, None)]
    with crash_on_write("open_loans_by_book"), pytest.raises(StreamingQueryException):
        ingest_loan("returned.parquet", fecha_entrega=date(2025, 7, 1))
    assert ingest_loan("lent_again.parquet") == []


def test_overdue_counts_use_processing_date_of_each_batch(
    inputs, warehouse, tmp_path, monkeypatch
):
    source_dir = tmp_path / "inbox"
    stream = OpenLoans(inputs, warehouse)
    overdue_counts = []
    loan = {"prestamoid": 1, "libroid": 7, "fecha_termino": date(2030, 1, 1)}
    for today in (date(2030, 1, 1), date(2030, 1, 2)):
        monkeypatch.setattr(
            "cuadre.streaming.loans.date", Mock(today=Mock(return_value=today))
        )
        write_parquet_file(source_dir / f"{today}.parquet", "prestamo", [loan])
        stream.catch_up(str(source_dir))
        overdue_counts.append(stream.result().first().overdue_loans)
    assert overdue_counts == [0, 1]


def test_engagement_deduplication_state_is_partitioned_and_pruned_by_month(
    inputs, warehouse, tmp_path
):
    stream = SectorFees(inputs, warehouse)
    source_dir = tmp_path / "inbox"
    write_parquet_file(source_dir / "a.parquet", "asesoria", TABLES["asesoria"])
    with (
        patch.object(SectorFees, "remember", side_effect=Crash),
        pytest.raises(StreamingQueryException),
    ):
        stream.catch_up(str(source_dir))
    stream.catch_up(str(source_dir))
    assert bag(stream.result()) == Counter(sector_fees())
    assert not list(tmp_path.glob("output/checkpoints/sector_fees/state"))

    unseen_df = stream.unseen(
        stream.changes(inputs.engagements).filter("fee_month = '2024-03-01'")
    )
    assert unseen_df.isEmpty()
    assert re.search(
        r"PartitionFilters: .*fee_month#\d+ = 2024-03-01", get_formatted_plan(unseen_df)
    )
    assert "BroadcastHashJoin LeftSemi" in get_formatted_plan(unseen_df)


def test_ingestion_parses_valid_lines_and_quarantines_invalid_lines_as_raw_text(
    inputs, warehouse, tmp_path
):
    stream = LineIntake(inputs, warehouse)
    lines = TABLES["asesoria_carga"]
    assert stream.result().isEmpty()
    write_parquet_file(tmp_path / "inbox" / "a.parquet", "asesoria_carga", lines)
    stream.catch_up(str(tmp_path / "inbox"))
    valid_fees = {
        row[3]: row[4]
        for row in map(typed, lines)
        if None not in row and row[4] <= 1_000_000
    }
    quarantined_fees = {
        line["linea"]: line["honorario"]
        for line in lines
        if line["linea"] not in valid_fees
    }
    assert dict(collect_tuples(stream.typed().select("linea", "fee"))) == valid_fees
    assert (
        dict(collect_tuples(stream.quarantine().select("linea", "honorario")))
        == quarantined_fees
    )

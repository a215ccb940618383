"""Tests for business rule edge cases, using synthetic data and hand-calculated expected results."""

from datetime import date
from decimal import Decimal

import pytest

from cuadre.jobs import JOBS
from tests.support.compare import collect_tuples
from tests.support.rows import code, make_worker
from tests.support.tables import write_tables


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, tables, **parameters):
        return JOBS[name](
            spark, write_tables(tmp_path / "data", **tables), **parameters
        )

    return run_job


def test_run_date_determines_invoice_year(run):
    invoices = [
        {
            "folio": 1,
            "tipo": "FACTURA",
            "fecha": date(2019, 2, 3),
            "numrun_cli": 123,
            "neto": -500,
        },
        {"folio": 2, "tipo": "FACTURA", "fecha": date(2024, 2, 3)},
    ]
    result_df = run(
        "invoice_analysis", {"comprobante": invoices}, run_date=date(2020, 1, 1)
    )
    assert collect_tuples(result_df) == [
        (1, "03 de Febrero   ", 2019, "000000123-", "$-500", "$", "$", "Alto", "CHEQUE")
    ]


def test_credit_ratings_change_exactly_at_thresholds(run):
    customers = [
        {
            "numrun": customer_id,
            "dvrun": "0",
            "estado": "A",
            "credito": 10_000,
            "saldo": balance,
        }
        for customer_id, balance in enumerate([4_999, 5_000, 8_000, 8_001, None])
    ]
    assert [
        row.rating
        for row in run("customer_credit_status", {"persona": customers}).collect()
    ] == [
        "Bueno ( $5.001)",
        "Regular ( $5.000)",
        "Regular ( $8.000)",
        "Critico",
        "Critico",
    ]


def test_stock_alerts_use_custom_exchange_rate_and_thresholds(run):
    shoe = {"descripcion": "zapato", "procedencia": "i", "vunitario": 1_005}
    products = [
        {
            **shoe,
            "codproducto": 2,
            "valorcompradolar": Decimal("0.50"),
            "totalstock": 81,
        },
        {**shoe, "codproducto": 1},
    ]
    thresholds = {"low_stock": 81, "high_stock": 81}
    result_df = run(
        "product_stock_alerts", {"producto": products}, exchange_rate=2001, **thresholds
    )
    assert collect_tuples(result_df) == [
        (2, "Zapato", "0,5 USD", "$1.001 PESOS", 81, "¡Reabastecer pronto!", "$905"),
        (1, "Zapato", " USD", "Sin registro", None, "Sin registro", "N/A"),
    ]


def test_income_limits_parse_with_or_without_thousands_separators(run):
    tables = {
        "persona": [
            {"numrun": n, "celular": 5, "renta": n} for n in (999, 1000, 2000, 2001)
        ]
    }
    result_df = run(
        "customer_income_bands", tables, min_income="1.000", max_income="2000"
    )
    assert [row.income for row in result_df.collect()] == ["$1.000", "$2.000"]


def test_mean_of_repeating_decimals_is_classified_correctly_at_threshold(run):
    properties = [
        {"id_tipo_propiedad": 1, "valor_arriendo": rent, "superficie": Decimal(area)}
        for rent, area in [(15_001, 3), (15_001, 3), (14_998, 3), (2, 0)]
    ]
    tables = {"propiedad": properties, "catalogo": [code("tipo_propiedad", 1, "Piso")]}
    assert collect_tuples(run("rent_by_property_type", tables)) == [
        (1, "Piso", 4, "$11.251", Decimal("2.25"), "$5.000", "Medio")
    ]


def test_total_pay_is_rounded_once_and_overlapping_bands_yield_one_row_each(run):
    codes = [
        code("profesion", 1, "Contador"),
        code("isapre", 1, "Salud"),
        code("rango_sueldo", 1, desde=0, hasta=1_005, porcentaje=Decimal(10)),
        code("rango_sueldo", 2, desde=1_005, hasta=2_000),
    ]
    common_fields = {
        "cod_profesion": 1,
        "cod_isapre": 1,
        "cod_tpcontrato": 4,
        "comision": Decimal("0.1"),
    }
    staff = [
        make_worker(1, sueldo=1_005, **common_fields),
        make_worker(2, sueldo=2_001, **common_fields),
    ]
    result_df = run(
        "professional_pay_statement", {"trabajador": staff, "catalogo": codes}
    )
    assert sorted(
        collect_tuples(result_df.select("name", "commission", "band_fee", "total_pay"))
    ) == [
        ("Ana Soto Díaz", 101, 0, 51_106),
        ("Ana Soto Díaz", 101, 101, 51_206),
    ]


def test_compound_raises_round_salary_after_each_step(run):
    fees_by_worker = {
        1: [(1, 0), (2, 1_000_000)],
        2: [(1, 1_000_000), (2, 0)],
        3: [(1, None)],
    }
    engagements = [
        {
            "id_profesional": worker_id,
            "honorario": fee,
            "fin_asesoria": date(2024, month, 9),
        }
        for worker_id, monthly_fees in fees_by_worker.items()
        for month, fee in monthly_fees
    ]
    tables = {
        "trabajador": [
            make_worker(worker_id, sueldo=104) for worker_id in fees_by_worker
        ],
        "asesoria": engagements,
    }
    assert sorted(collect_tuples(run("compound_salary_adjustments", tables))) == [
        (1, 104, 2, 131),
        (2, 104, 2, 132),
        (3, 104, 0, 104),
    ]


def test_tiers_change_at_30_and_66_engagements(run):
    counts = (29, 30, 65, 66)
    tables = {
        "empresa": [{"cod_empresa": n, "nombre_empresa": str(n)} for n in counts],
        "asesoria": [
            {"cod_empresa": n, "fin_asesoria": date(2024, 5, 1)}
            for n in counts
            for _ in range(n)
        ],
    }
    assert collect_tuples(
        run("advised_company_tiers", tables).select("monthly_jobs", "tier")
    ) == [
        (2, "CLIENTE POCO CONCURRIDO"),
        (3, "CLIENTE"),
        (5, "CLIENTE"),
        (6, "CLIENTE PREMIUM"),
    ]


@pytest.mark.parametrize(
    "distinct_copies, expected",
    [(False, (4, 1, 3, "25%", "S")), (True, (3, 1, 2, "33%", "N"))],
)
def test_distinct_copies_option_deduplicates_copy_loaned_twice(
    run, distinct_copies, expected
):
    loan = {
        "libroid": 7,
        "ejemplarid": 1,
        "empleadoid": 150,
        "fecha_inicio": date(2023, 7, 31),
    }
    tables = {
        "producto": [{"codproducto": 7, "ejemplares": [1, 2, 3]}],
        "prestamo": [loan, loan],
    }
    result_df = run("book_stock_control", tables, distinct_copies=distinct_copies)
    assert collect_tuples(result_df) == [(1, 7, None, *expected)]


def test_rebate_applies_to_unrounded_fine(run):
    dates = {"fecha_termino": date(2023, 12, 31), "fecha_entrega": date(2024, 1, 1)}
    tables = {
        "catalogo": [code("carrera", 1, "Arte", porcentaje=Decimal(50))],
        "persona": [{"numrun": 1, "carreraid": 1}],
        "producto": [{"codproducto": 1, "vunitario": 100_020}, {"codproducto": 2}],
        "prestamo": [
            {"prestamoid": n, "libroid": n, "alumnoid": 1, **dates} for n in (1, 2)
        ],
    }
    result_df = run("late_return_fines_display", tables).select(
        "price", "fine", "net_fine"
    )
    assert collect_tuples(result_df) == [
        ("$100.020", "$3.001", "$1.500"),
        (None, None, None),
    ]


def test_ticket_bonus_display_sorts_amounts_numerically(run):
    common_fields = {"cod_isapre": 1, "sueldo": 1_000, "fecnac": date(1990, 1, 1)}
    tables = {
        "catalogo": [code("isapre", 1, "Salud", porcentaje=Decimal(5))],
        "trabajador": [
            make_worker(1, **common_fields),
            make_worker(2, **common_fields),
        ],
        "comprobante": [
            {"folio": folio, "tipo": "TICKET", "numrut_t": 1, "total": amount}
            for folio, amount in enumerate([55_800, 155_800])
        ],
    }
    result_df = run("ticket_bonus_display", tables).select(
        "num", "ticket", "amount", "bonus"
    )
    assert collect_tuples(result_df) == [
        (110, "1", "$155.800", "$10.906"),
        (100, "0", "$55.800", "$2.790"),
        (120, "No hay info", "$0", "$0"),
    ]


def test_instalments_sum_to_balance_and_due_dates_clamp_to_month_end(run):
    card = {
        "nro_tarjeta": 1,
        "dia_pago_mensual": 31,
        "cupo_compra": 90,
        "cupo_disp_compra": -11,
    }
    result_df = run(
        "card_instalment_schedule",
        {"tarjeta": [card]},
        instalments=3,
        run_date=date(2023, 12, 31),
    )
    assert sorted(collect_tuples(result_df)) == [
        (1, 1, date(2024, 1, 31), 33),
        (1, 2, date(2024, 2, 29), 33),
        (1, 3, date(2024, 3, 31), 35),
    ]


def test_lookup_without_surname_returns_all_staff(run):
    assert (
        run(
            "surname_lookup",
            {"trabajador": [make_worker(1), make_worker(2)]},
            surname=None,
        ).count()
        == 2
    )


def test_case_insensitive_lookup_is_accent_sensitive(run):
    staff = [make_worker(1, appaterno="MUÑOZ"), make_worker(2, appaterno="munoz")]
    result_df = run(
        "surname_lookup_ignore_case", {"trabajador": staff}, surname="muñOZ"
    )
    assert [row.appaterno for row in result_df.collect()] == ["MUÑOZ"]

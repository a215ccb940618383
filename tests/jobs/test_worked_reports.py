"""Test report thresholds, null handling and sort order against hand-computed synthetic cases."""

from datetime import date
from decimal import Decimal

import pytest

from cuadre.jobs import JOBS
from tests.support.compare import collect_tuples
from tests.support.rows import code, make_company, make_engagement, make_worker
from tests.support.tables import write_tables

RUN_DATE = date(2025, 7, 15)
NEXT_DAY = date(2025, 7, 16)
MARCH_1 = date(2024, 3, 1)
MARCH_31 = date(2024, 3, 31)
APRIL_1 = date(2024, 4, 1)
APRIL_30 = date(2024, 4, 30)
MAY_1 = date(2024, 5, 1)


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: collect_tuples(
        JOBS[name](spark, write_tables(tmp_path, **tables))
    )


def make_sale(sale_type, seller_id, **values):
    return {"tipo": sale_type, "numrut_t": seller_id, **values}


def test_cashier_sales_keeps_totals_above_50000_sorted_descending(run):
    rows = run(
        "cashier_sales",
        catalogo=[code("categoria", 1, "Cajero"), code("comuna", 1, "Ñuble")],
        trabajador=[
            make_worker(n, id_categoria=1, id_ciudad=1 if n < 4 else None)
            for n in (1, 2, 3, 4)
        ],
        comprobante=[
            make_sale("TICKET", 1, total=50_001, valor_comision=-500),
            make_sale("TICKET", 1),
            make_sale("TICKET", 2, total=1_234_567_890),
            make_sale("TICKET", 3, total=50_000),
            make_sale("FACTURA", 3, total=9),
            make_sale("TICKET", 4, total=99_999),
        ],
    )
    assert rows == [
        (
            "          2-K",
            "Ana Soto",
            1,
            "$1.234.567.890",
            "         $0",
            "CAJERO",
            "ÑUBLE",
        ),
        (
            "          1-K",
            "Ana Soto",
            2,
            "    $50.001",
            "      -$500",
            "CAJERO",
            "ÑUBLE",
        ),
    ]


def test_tenure_bonus_increases_after_ten_years_with_one_row_per_active_status(run):
    def make_marital_status(worker_id, status_id, end_date=None):
        return {
            "numrut_t": worker_id,
            "id_estcivil": status_id,
            "fecter_estcivil": end_date,
        }

    rows = run(
        "worker_bonuses",
        catalogo=[
            *[code("isapre", n, name) for n, name in enumerate(["fonasa", "Otra"])],
            *[
                code("estado_civil", n, name)
                for n, name in enumerate(["soltera", "viuda"])
            ],
            code("afp", 1, "CAJA"),
        ],
        trabajador=[
            make_worker(
                n,
                sueldo=1050,
                fecing=date(2014, 7, 16 - n),
                cod_isapre=n % 2,
                cod_afp=1,
            )
            for n in (0, 1, 2)
        ],
        est_civil=[
            make_marital_status(0, 0),
            make_marital_status(1, 1, NEXT_DAY),
            make_marital_status(1, 0),
            make_marital_status(2, 0, RUN_DATE),
        ],
        persona=[{"numrun": n, "numrut_t": 0} for n in (1, 2)],
    )
    assert [(*row[3:6], row[7].strip(), row[8].strip(), row[10]) for row in rows] == [
        (10, 2, "Fonasa", "$11", "$105", "SOLTERA"),
        (11, 0, "Otra", "$0", "$158", "SOLTERA"),
        (11, 0, "Otra", "$0", "$158", "VIUDA"),
    ]


def test_recent_customers_signed_up_after_rounded_overall_mean_year(run):
    def make_customer(customer_id, year, customer_type=1):
        signup_date = year and date(year, 1, 31)
        attributes = {
            "cod_tipo_cliente": customer_type,
            "cod_prof_ofic": 1,
            "fecha_inscripcion": signup_date,
        }
        names = {
            "pnombre": "eva",
            "appaterno": "o'neil",
            "apmaterno": "PAZ",
            "direccion": "",
        }
        return {"numrun": customer_id, "dvrun": "k", **names, **attributes}

    rows = run(
        "recent_customers",
        catalogo=[
            code("tipo_cliente", 1, "Trabajadores dependientes"),
            code("profesion", 1, "Contador"),
        ],
        # The mean signup year is 2019.5, which rounds to 2020.
        persona=[
            *map(make_customer, (2000, 1000, 3, 4), (2021, 2021, 2020, None)),
            make_customer(5, 2016, customer_type=9),
        ],
    )
    assert rows == [
        ("1.000-k", "Eva  O'Neil Paz", "CONTADOR", "31-01-2021", None),
        ("2.000-k", "Eva  O'Neil Paz", "CONTADOR", "31-01-2021", None),
    ]


def test_credit_threshold_uses_prior_year_cards_with_known_holders(run):
    cards = [
        (1, 2024, 1000),
        (2, 2020, 1001),
        (3, 2025, 5000),
        (3, 2025, 999),
        (99, 2024, 10**9),
    ]
    birth_dates = [None, date(2000, 7, 15), date(2000, 7, 16)]
    rows = run(
        "credit_increase_candidates",
        catalogo=[code("tipo_cliente", 1, "Socio")],
        persona=[
            {
                "numrun": n,
                "dvrun": "0",
                "cod_tipo_cliente": 1,
                "fecha_nacimiento": birth_date,
            }
            for n, birth_date in enumerate(birth_dates, 1)
        ],
        tarjeta=[
            {
                "numrun": holder_id,
                "fecha_solic_tarjeta": date(year, 1, 1),
                "cupo_disp_compra": credit,
            }
            for holder_id, year, credit in cards
        ],
    )
    assert rows == [
        ("3-0", 24, "     $5.000", "SOCIO"),
        ("2-0", 25, "     $1.001", "SOCIO"),
        ("1-0", None, "     $1.000", "SOCIO"),
    ]


SECTOR_TABLES = {
    "catalogo": [code("sector", n) for n in (2, 3, 4, 5)],
    "empresa": [make_company(n, cod_sector=n) for n in (3, 4, 5)],
    "trabajador": [make_worker(n) for n in (1, 2, 3, 4)],
    "asesoria": [
        *[make_engagement(1, 3, 10, RUN_DATE)] * 2,
        make_engagement(1, 4, None, RUN_DATE),
        *[
            make_engagement(2, 3, 10, NEXT_DAY),
            make_engagement(2, 4, 10, None),
            make_engagement(2, 5, 10, MAY_1),
        ],
        *[make_engagement(3, 3, 10, None), make_engagement(3, 4, 10, None)],
        *[make_engagement(4, 3, 10, MAY_1), make_engagement(4, 99, 10, MAY_1)],
    ],
}


def test_cross_sector_qualifies_on_any_engagement_but_sums_only_completed_ones(run):
    assert run("cross_sector_professionals", **SECTOR_TABLES) == [
        (1, "Soto Díaz Ana", 2, 20, 1, 0, 3, 20),
        (2, "Soto Díaz Ana", 0, 0, 0, 0, 0, 0),
    ]


def test_sector_overlap_counts_every_pair_of_catalog_sectors(run):
    assert sorted(run("sector_overlap", **SECTOR_TABLES)) == [
        (2, 3, 0, 0, 4),
        (2, 4, 0, 0, 3),
        (2, 5, 0, 0, 1),
        (3, 4, 3, 1, 0),
        (3, 5, 1, 3, 0),
        (4, 5, 1, 2, 0),
    ]


def test_april_fee_summary_treats_null_fee_as_zero(run):
    fees = [(5, APRIL_1), (None, APRIL_30), (99, MARCH_31), (99, MAY_1)]
    rows = run(
        "monthly_fee_summary",
        catalogo=[code("profesion", 1, "Abogada")],
        empresa=[make_company(1)],
        trabajador=[make_worker(1, cod_profesion=1), make_worker(2, cod_profesion=9)],
        asesoria=[
            make_engagement(n, company_id, *fee)
            for n in (1, 2)
            for company_id in (1, 99)
            for fee in fees
        ],
    )
    assert rows == [(1, "Soto Díaz Ana", "Abogada", None, 2, 5, 3, 0, 5)]


MARCH_TABLES = {
    "trabajador": [make_worker(n, sueldo=1005) for n in range(1, 6)],
    "asesoria": [
        make_engagement(2, 1, 999_999, MARCH_1),
        *[make_engagement(1, 1, 500_000, MARCH_31)] * 2,
        make_engagement(3, 1, 0, MARCH_1),
        make_engagement(4, 1, None, MARCH_1),
        make_engagement(5, 1, 7, APRIL_1),
    ],
}


def test_fee_salary_snapshot_requires_positive_fees(run):
    assert run("fee_salary_snapshot", **MARCH_TABLES) == [
        (1_000_000, 1, 1, 1005),
        (999_999, 2, 2, 1005),
    ]


def test_higher_raise_starts_at_one_million_in_fees_and_lower_raise_at_zero(run):
    salaries = [
        salary for _, _, salary in sorted(run("salary_adjustment", **MARCH_TABLES))
    ]
    assert salaries == [1156, 1106, 1106, 1005, 1005]


def test_education_raise_requires_one_or_two_dependants_and_exact_category_match(run):
    percentages = [Decimal("2.5"), None, Decimal(1)]
    # (worker ID, category ID, education level ID, number of dependants)
    workers = [
        (1, 1, 0, 1),
        (2, 1, 1, 2),
        (3, 1, 2, 2),
        (4, 1, 0, 3),
        (5, 1, 0, 0),
        (6, 2, 0, 1),
    ]
    rows = run(
        "education_raises",
        catalogo=[
            code("categoria", 1, "CAJERO"),
            code("categoria", 2, "Cajero"),
            *[
                code("escolaridad", n, f"Nivel {n}", porcentaje=p)
                for n, p in enumerate(percentages)
            ],
        ],
        trabajador=[
            make_worker(n, id_categoria=c, id_escolaridad=e, sueldo=100)
            for n, c, e, _ in workers
        ],
        persona=[
            {"numrut_t": n} for n, *_, dependants in workers for _ in range(dependants)
        ],
    )
    assert rows == [
        ("3-K", "Ana Soto Díaz", "Nivel 2", 1, 100, 1, 101),
        ("1-K", "Ana Soto Díaz", "Nivel 0", Decimal("2.5"), 100, 3, 103),
        ("2-K", "Ana Soto Díaz", "Nivel 1", None, 100, None, None),
    ]


def test_worker_directory_has_inclusive_salary_bounds_and_sorts_null_city_as_z(run):
    workers = [
        (650_000, 1),
        (3_000_000, None),
        (700_000, 2),
        (649_999, 1),
        (3_000_001, 1),
    ]
    rows = run(
        "worker_directory",
        catalogo=[code("comuna", 1, "Talca"), code("comuna", 2, "ñuble")],
        trabajador=[
            make_worker(n, sueldo=salary, id_ciudad=city_id)
            for n, (salary, city_id) in enumerate(workers)
        ],
    )
    assert [row[2:] for row in rows] == [
        (None, "ÑUBLE", "   $700.000"),
        (None, "SIN CIUDAD", " $3.000.000"),
        (None, "TALCA", "   $650.000"),
    ]


def test_branch_salaries_group_by_name_and_filter_on_unrounded_mean(run):
    workers = [(1, 900_000), (2, 900_000), (2, 900_001), (3, 900_000)]
    branches = enumerate(["Sur", "Sur", "SUR"], 1)
    rows = run(
        "salary_by_category_branch",
        catalogo=[
            code("categoria", 1, "Jefe"),
            *[code("sucursal", n, name) for n, name in branches],
        ],
        trabajador=[
            make_worker(n, id_categoria=1, id_sucursal=branch_id, sueldo=salary)
            for n, (branch_id, salary) in enumerate(workers)
        ],
    )
    assert rows == [(1, "Jefe", 3, "Sur", "$900.000")]


def make_tenure_band(band_id, percent, valid_from, valid_to=None):
    validity = {"vig_desde": valid_from, "vig_hasta": valid_to}
    return code(
        "tramo_antiguedad",
        band_id,
        desde=5,
        hasta=9,
        porcentaje=Decimal(percent),
        **validity,
    )


def test_seller_pay_uses_highest_tenure_rate_valid_at_month_start(run):
    rows = run(
        "seller_monthly_pay",
        catalogo=[
            make_tenure_band(1, 2, MARCH_1),
            make_tenure_band(2, 5, MARCH_1, APRIL_1),
        ],
        trabajador=[
            make_worker(
                1, sueldo=1000, comision=Decimal("0.05"), fecing=date(2019, 4, 1)
            )
        ],
        comprobante=[
            make_sale("FACTURA", 1, fecha=MARCH_31, neto=-10),
            make_sale("FACTURA", 1, fecha=APRIL_30, neto=30),
            make_sale("FACTURA", 1, fecha=MAY_1),
            make_sale("FACTURA", 1, neto=500),
        ],
    )
    assert sorted(rows) == [
        (1, MARCH_1, -10, 1000, -1, 0, 999),
        (1, APRIL_1, 30, 1000, 2, 50, 1052),
        (1, MAY_1, 0, 1000, 0, 20, 1020),
    ]


def test_payslip_sums_rounded_components_and_computes_deductions_on_base_salary(run):
    june_1 = date(2025, 6, 1)
    june_30 = date(2025, 6, 30)
    july_1 = date(2025, 7, 1)
    contract_terms = {
        "comision": Decimal("0.05"),
        "cod_tpcontrato": 3,
        "cod_afp": 1,
        "cod_isapre": 1,
    }
    rows = run(
        "net_payslip",
        catalogo=[
            make_tenure_band(1, 5, june_1),
            code("comision_arriendo", 1, desde=1, hasta=1, monto=300),
            code("afp", 1, porcentaje=Decimal("10.05")),
            code("isapre", 1, porcentaje=Decimal(7)),
        ],
        trabajador=[
            make_worker(1, sueldo=1000, fecing=date(2020, 6, 1), **contract_terms),
            make_worker(2, sueldo=500, fecing=june_30),
            make_worker(3, sueldo=500, fecing=july_1),
        ],
        comprobante=[
            make_sale("FACTURA", 1, fecha=june_1, neto=30, valor_comision=999),
            make_sale("TICKET", 1, fecha=june_30, neto=999, valor_comision=8),
            make_sale("TICKET", 1, fecha=july_1, valor_comision=999),
        ],
        propiedad=[
            {"numrut_emp": 1, "fecini_arriendo": june_30},
            {"numrut_emp": 1, "fecini_arriendo": june_1, "fecter_arriendo": june_30},
        ],
    )
    assert sorted(rows) == [
        (1, june_1, 1000, 10, 300, 50, 60_000, 40_000, 101_360, 101, 70, 101_189),
        (2, june_1, 500, 0, 0, 0, 0, 40_000, 40_500, 0, 0, 40_500),
    ]


def make_loan(loan_id, copy_id, start, return_date, **values):
    ids = {"prestamoid": loan_id, "libroid": 1, "ejemplarid": copy_id}
    return {**ids, "fecha_inicio": start, "fecha_entrega": return_date, **values}


LOAN_TABLES = {
    "producto": [{"codproducto": 1, "ejemplares": [1, 2, 2, 3, None]}],
    "prestamo": [
        make_loan(1, 1, MARCH_1, MAY_1),
        make_loan(1, 1, MARCH_1, None),
        make_loan(2, 1, APRIL_1, date(2024, 4, 4)),
        make_loan(3, 2, MARCH_31, APRIL_30),
        make_loan(4, 2, APRIL_30, MAY_1),
        make_loan(5, 9, MARCH_1, None),
    ],
}


def test_loan_interval_includes_start_date_and_excludes_return_date(run):
    assert sorted(run("book_stock_history", **LOAN_TABLES)) == [
        (1, MARCH_1, 3, 1, 2),
        (1, APRIL_1, 3, 2, 1),
    ]


def test_loan_starting_on_previous_return_date_is_not_double_lending(run):
    assert run("check_double_lending", **LOAN_TABLES) == [(1, 1, APRIL_1, 2, 3)]


def test_fine_accrues_until_any_record_of_the_loan_has_a_return_date(run):
    loan_fields = {"alumnoid": 1, "fecha_termino": date(2025, 7, 5)}
    returns = [(1, None), (1, date(2025, 7, 6)), (2, None), (3, date(2025, 7, 5))]
    rows = run(
        "student_fine_balance",
        persona=[{"numrun": 1}],
        producto=[{"codproducto": 1, "vunitario": 50}],
        prestamo=[
            make_loan(loan_id, 1, None, return_date, **loan_fields)
            for loan_id, return_date in returns
        ],
    )
    assert rows == [(1, 2, 2, 15)]


def test_invoice_total_mismatch_is_flagged_only_when_all_amounts_are_non_null(run):
    amounts = [
        (100, 19, 119),
        (100, 19, 118),
        (100, None, 5),
        (2**31 - 1, 2**31 - 1, 0),
    ]
    invoices = [
        make_sale("FACTURA", 1, folio=n, neto=net, iva=tax, total=total)
        for n, (net, tax, total) in enumerate(amounts)
    ]
    rows = run("check_invoice_totals", comprobante=invoices)
    assert sorted((row[0], row[-1]) for row in rows) == [(1, -1), (3, 2 - 2**32)]


def test_duplicate_company_check_is_null_safe_and_case_sensitive(run):
    names = {7: "Firma", 3: "Firma", 5: "Firma", 1: "FIRMA"}
    companies = [
        make_company(n, rut_empresa=None, nombre_empresa=name)
        for n, name in names.items()
    ]
    assert sorted(run("check_duplicate_companies", empresa=companies)) == [
        (5, 3, 3, "Firma"),
        (7, 3, 3, "Firma"),
    ]


def test_receivables_change_aging_bucket_after_0_30_and_90_days(run):
    due_dates = [
        RUN_DATE,
        date(2025, 6, 15),
        date(2025, 6, 14),
        date(2025, 4, 16),
        date(2025, 4, 15),
        None,
    ]
    invoices = [
        make_sale("FACTURA", 1, estado="EM", fecha=day, total=10**n)
        for n, day in enumerate(due_dates)
    ]
    assert run("receivables_aging", comprobante=invoices) == [
        (None, 6, 1, 10, 1100, 10_000, 100_000, 111_111)
    ]


def test_peak_load_uses_inclusive_end_dates_and_ignores_reversed_intervals(run):
    periods = [
        (MARCH_1, MARCH_31),
        (MARCH_31, APRIL_1),
        (MAY_1, MARCH_1),
        (RUN_DATE, None),
    ]
    engagements = [make_engagement(1, 1, 0, end, start=start) for start, end in periods]
    assert run("company_peak_load", asesoria=engagements) == [(1, 2, MARCH_31, 33)]


def test_top_professionals_breaks_ties_by_id_and_includes_unranked_fees_in_total(run):
    engagements = [
        make_engagement(n, 1, fee, MAY_1)
        for n, fee in [(4, 9), (3, 5), (2, 5), (1, 2), (2, None)]
    ]
    assert sorted(run("top_professionals_by_company", asesoria=engagements)) == [
        (1, 1, 4, 1, 9, 21),
        (1, 2, 2, 2, 5, 21),
        (1, 3, 3, 1, 5, 21),
    ]


def test_duplicate_parent_is_rejected_without_duplicating_child_rows(run):
    codes = dict.fromkeys(("cod_profesion", "cod_afp", "cod_isapre"), 1)
    rows = run(
        "rebuild_consulting_schema",
        catalogo=[
            code(name, 1) for name in ("sector", "comuna", "profesion", "afp", "isapre")
        ],
        empresa=[make_company(1, cod_sector=1, cod_comuna=1)] * 2,
        trabajador=[make_worker(1, sueldo=salary, **codes) for salary in (8, 7)],
        asesoria=[make_engagement(1, 1, 5, MAY_1)],
    )
    assert sorted(rows) == [
        ("asesoria", 1, 1, 0, 5),
        ("catalogo", 5, 5, 0, 0),
        ("empresa", 2, 1, 1, 0),
        ("trabajador", 2, 1, 1, 7),
    ]

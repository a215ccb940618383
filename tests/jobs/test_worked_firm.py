"""Tests for summary and audit jobs, using a small synthetic firm and hand-calculated results."""

from collections import Counter
from datetime import date
from decimal import Decimal
from math import nan

import pytest

from cuadre.jobs import JOBS
from tests.support.compare import bag
from tests.support.rows import code, make_company, make_engagement, make_worker
from tests.support.tables import write_tables

RUN_DATE = date(2025, 7, 15)
NEXT_DAY = date(2025, 7, 16)
JANUARY = date(2024, 1, 1)
MAY = date(2024, 5, 1)
LAST_JUNE = date(2025, 6, 1)
LOW_ACTIVITY_LABEL = "CLIENTE POCO CONCURRIDO"


def table(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


STAFF = table(
    "numrut_sup sueldo id_sucursal fecnac fecing cod_afp cod_profesion",
    (None, 1000, 1, date(1984, 7, 15), date(2020, 7, 15), 1, 1),
    (1, 105, 1, date(1984, 7, 16), date(2020, 7, 16), 1, 2),
    (2, 105, 1, None, date(2020, 7, 15), 1, 2),
    (4, 500, 9, None, date(2020, 7, 15), 9, 2),
    (99, 2000, 9, None, date(2020, 7, 15), 9, 2),
)
FIRM_TABLES = {
    "catalogo": [
        *[code("sucursal", n, "Centro") for n in (1, 2)],
        *[
            code("tipo_propiedad", n, name)
            for n, name in enumerate(["Casa", "Piso"], 1)
        ],
        code("afp", 1, porcentaje=Decimal(10)),
        code("profesion", 1, porcentaje=Decimal("2.5")),
        code("rango_sueldo", 1, desde=0, hasta=500),
        code("rango_sueldo", 2, desde=500, hasta=1000),
        code("rango_sueldo", 3, desde=1001),
        code("bono_antiguedad", 1, desde=5, hasta=9),
        *[code("comision_arriendo", n, desde=1, hasta=n, monto=10 * n) for n in (1, 2)],
    ],
    "trabajador": [
        make_worker(worker_id, **fields) for worker_id, fields in enumerate(STAFF, 1)
    ],
    "est_civil": table(
        "numrut_t id_estcivil fecini_estcivil fecter_estcivil",
        (1, 1, JANUARY, MAY),
        (1, 2, MAY, None),
        (2, 1, MAY, JANUARY),
        (3, 1, JANUARY, NEXT_DAY),
        (4, 1, JANUARY, RUN_DATE),
    ),
    "propiedad": table(
        "nro_propiedad numrut_emp id_tipo_propiedad valor_arriendo fecini_arriendo fecter_arriendo",
        (1, 1, 1, 300, RUN_DATE, None),
        (2, 1, 1, 400, JANUARY, RUN_DATE),
        (3, 2, 9, 500, None, None),
    ),
    "empresa": [make_company(1, cod_sector=3), make_company(2, cod_sector=5)],
    "asesoria": [
        make_engagement(1, 1, 100, MAY),
        make_engagement(2, 1, 20, MAY),
        make_engagement(3, 1, 29, MAY),
        make_engagement(3, 1, None, MAY),
        make_engagement(3, 2, 7, LAST_JUNE),
    ],
    "persona": table("numrun credito", (1, 200), (2, 0)),
    "tarjeta": table(
        "numrun cupo_compra cupo_disp_compra cupo_super_avance cupo_disp_sp_avance",
        (1, 100, 70, 10, 10),
        (1, 0, -10, 10, 5),
    ),
    "comprobante": table(
        "numrun_cli tipo estado total",
        (1, "FACTURA", "EM", 5),
        (1, "FACTURA", "EM", None),
        (1, "FACTURA", "PA", 99),
    ),
    "producto": table(
        "codproducto codproducto_rel totalstock ejemplares",
        (10, 11, 0, [1, 1]),
        (11, 26, None, None),
        (26, 99, 4, []),
        (27, 99, -1, None),
    ),
    "prestamo": table(
        "libroid ejemplarid", (10, 1), (10, 2), (10, 2), (99, 1), (99, None)
    ),
    "orders": table("o_orderkey o_totalprice", (1, 9.5), (2, 3.0)),
    "lineitem": table(
        "l_orderkey l_extendedprice l_discount l_tax",
        (1, 8.0, 0.5, 0.25),
        (3, 2.0, nan, None),
    ),
}

EXPECTED = {
    "agent_rental_earnings": [(1, 2, 1, 300, 20, 1020), (2, 1, 0, 0, 0, 105)],
    "branch_payroll_summary": [(1, 3, 1210, 122, 0, 1088), (9, 2, 2500, 0, 0, 2500)],
    "staff_by_branch_age": [(1, 1, "Centro", 3, 1, 1), (2, 2, "Centro", 0, 0, 0)],
    "rental_occupancy": [
        (1, 1, "Casa", 2, 1, 1, RUN_DATE),
        (2, 2, "Piso", 0, 0, 0, RUN_DATE),
    ],
    "monthly_allowances": [
        (MAY, 1, 1, 100, 0, 3, 3),
        (MAY, 2, 1, 20, 0, 0, 0),
        (MAY, 3, 2, 29, 0, 0, 0),
        (LAST_JUNE, 3, 1, 7, 0, 0, 0),
    ],
    "company_tier_changes": [
        (1, 2023, 0, None, None, "same"),
        (1, 2024, 4, LOW_ACTIVITY_LABEL, None, "up"),
        (1, 2025, 0, None, LOW_ACTIVITY_LABEL, "down"),
        (2, 2023, 0, None, None, "same"),
        (2, 2024, 0, None, None, "same"),
        (2, 2025, 1, LOW_ACTIVITY_LABEL, None, "up"),
    ],
    "sector_fee_matrix": [
        ("detail", 2024, 1, 100, 0, 0, 1),
        ("detail", 2024, 2, 49, 0, 0, 2),
        ("detail", 2025, 2, 0, 0, 7, 1),
        ("year", 2024, None, 149, 0, 0, 3),
        ("year", 2025, None, 0, 0, 7, 1),
        ("total", None, None, 149, 0, 7, 3),
    ],
    # 100 exceeds twice the unrounded mean (49.67), but not twice the reported rounded mean (50).
    "fees_above_company_mean": [(1, 1, JANUARY, 100, 50)],
    "customer_credit_exposure": [(1, 2, 45, 2, 5, 50, 0.25), (2, 0, 0, 0, 0, 0, None)],
    "invoice_line_totals": [
        (1, 9.5, 1, 5.0, "paired"),
        (2, 3.0, 0, 0.0, "no_lines"),
        (3, None, 1, 2.0, "no_header"),
    ],
    "supervisor_chain": [
        (1, "ok", 1, 0),
        (2, "ok", 1, 1),
        (3, "ok", 1, 2),
        (4, "cycle", None, None),
        (5, "broken", 5, 0),
    ],
    "team_payroll": [(1, 1, 2, 210, 49), (2, 1, 1, 105, 29)],
    "product_families": [
        (10, 10, 3, 4),
        (11, 10, 3, 4),
        (26, 10, 3, 4),
        (27, 27, 1, -1),
    ],
    "substitute_in_stock": [(10, 26, 2, 4), (27, None, None, None)],
    "relink_products": [
        (10, None, None, 11),
        (11, None, None, 26),
        (26, None, None, 27),
        (27, None, None, 99),
    ],
    "check_status_history": [(1, 1, 0, 1), (2, 0, 1, 0), (4, 0, 0, 0), (5, 0, 0, 0)],
    "check_band_coverage": [
        ("rango_sueldo", 4, 500, 2),
        ("rango_sueldo", 5, 2000, 0),
        ("bono_antiguedad", 2, 4, 0),
    ],
    "check_loan_copies": [(10, 2, 2, True), (99, 1, 1, False)],
}


@pytest.fixture(scope="module")
def firm(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("firm"), **FIRM_TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, firm, name):
    assert bag(JOBS[name](spark, firm)) == Counter(EXPECTED[name])

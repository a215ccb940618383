"""Generate small edge-case input tables that satisfy only key and not-null constraints.

All names, IDs, addresses and corrupted text are synthetic. Values are sampled from pools of
boundary values, rounding ties, extremes and malformed data. Tables are skewed, with one hot key
accounting for about a third of the rows.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from math import inf, nan

from tests.support.tables import Rows

INT_MAX, INT_MIN = 2**31 - 1, -(2**31)


def _boundary_values(*limits: int) -> list[int]:
    return [limit + offset for limit in limits for offset in (-1, 0, 1)]


def _boundary_dates(*days: str) -> list[date]:
    return [
        date.fromisoformat(day) + timedelta(offset)
        for day in days
        for offset in (-1, 0, 1)
    ]


def _parse_decimals(text: str) -> list[Decimal]:
    return [Decimal(number) for number in text.split()]


NAMES = [
    *[
        "",
        " ",
        "ana",
        " ANA ",
        "PEREZ",
        "Perez",
        "PÉREZ",
        "PEREZ ",
        "romero",
        "ROMERO",
        "Rómero",
    ],
    *["o'higgins", "díaz-ñÚñez", "mu�oz", "3RA av.sur", "a_b\tc", "x- y", "😀z", "￮a"],
]
DESCRIPTIONS = [
    *[
        "",
        " zapato ",
        "ZAPATO niño/a",
        "sobrezapatos",
        'zapato "x";y',
        "zapato\r\n2\n3\r",
    ],
    *["#zapato", "zapato\\", '""', "zapa to", "null", "zapato " + "muy largo " * 500],
]
AMOUNTS = [
    *_boundary_values(0, 50_000, 100_000),
    50_010,
    100_050,
    -500,
    -15,
    25,
    9_999_999,
    10**7,
]
SALARIES = [
    *_boundary_values(650_000, 900_000, 3_000_000),
    0,
    5,
    -5,
    50,
    -1_000_050,
    1_000_010,
    INT_MAX,
]
FEES = [*_boundary_values(0, 1_000_000), 500_000, 500_000, 3, -3, -750_000, 40_000]
PERCENTS = _parse_decimals("0 4 4.01 5.5 7 12.35 -2.5 100 999.99")
EVENT_DATES = _boundary_dates(
    *[
        "2022-01-01",
        "2023-01-01",
        "2023-07-01",
        "2023-07-31",
        "2024-01-01",
        "2024-03-01",
    ],
    *[
        "2024-04-01",
        "2024-04-30",
        "2024-09-10",
        "2025-01-01",
        "2025-06-01",
        "2025-07-15",
    ],
)
LIFE_EVENT_DATES = _boundary_dates(
    *[
        "1975-07-15",
        "1984-07-15",
        "2000-02-29",
        "2014-07-15",
        "2019-04-01",
        "2025-07-15",
    ],
    *["2026-07-15"],
)
RAW_FEES = [
    *[
        "1000000",
        "1000000.49",
        "1000000.5",
        " 250 ",
        "-0.5",
        "2.5",
        "007",
        "1." + "9" * 50,
    ]
    * 4,
    *["999999999999.5", "1234567890123"],
    *["", " ", "5.", ".5", "+5", "1e3", "1,5", "5\n", "\t5", "٣"],
]
RAW_DATES = [
    *[
        "01/03/2024",
        "01-03-2024",
        "01032024",
        "01/042024",
        " 29.02.2024\n",
        "x01y01z1900",
    ]
    * 6,
    *["29/02/2023", "31/12/1899", "2024-03-01", "1/3/2024", "01/03/24", "010320245"],
    *["00/00/0000", ""],
]
CODE_LIST_NAMES = {
    "comuna": ["Ñuble", "alto", "ALTO", "ZZZZZ", ""],
    "sucursal": ["Norte", "Norte", "NORTE", "Norte ", "Sur"],
    "categoria": ["CAJERO", "Cajero", "CAJERO ", "CAJERO", "Bodega"],
    "estado_civil": ["Soltería", "Unión civil", "viudez", "VIUDEZ", "viudez"],
    "tipo_cliente": ["Trabajadores dependientes"] * 3
    + ["TRABAJADORES DEPENDIENTES", "Otros"],
    "sector": ["Agro", "Energía", "Banca", "Comercio", "Minas"],
    "tipo_propiedad": ["Casa", "Piso", "Local", "Sitio", "Bodega"],
    "isapre": ["FONASA", "fonasa", "salud-uno", "SALUD dos", "Fonasa "],
    "afp": ["caja ñ", "FONDO a", "fondo/b", "c", "d"],
    "escolaridad": ["Básica", "Media", "Técnica", "Superior", "Ninguna"],
    "profesion": ["Contador", "VENDEDOR", "vendedor", "Contador general", "Árbitro"],
    "tipo_contrato": ["Fijo", "Plazo", "Obra", "Horas", "Práctica"],
    "carrera": ["Arte", "Derecho", "Física", "Historia", "Música"],
}
YEAR_BANDS = [
    (-1, 0),
    (2, 6),
    (6, 11),
    (6, 11),
    (25, 20),
    (None, 99),
    (40, None),
    (41, 2**62),
]
BANDS = {
    "bono_antiguedad": YEAR_BANDS,
    "tramo_antiguedad": YEAR_BANDS * 3,
    "rango_sueldo": [
        (-(2**62), 5),
        (650_000, 900_000),
        (900_000, 3_000_000),
        (10**9, 2**62),
    ],
    "comision_arriendo": [(0, 0), (1, 2), (1, 2), (2, 3), (5, 2**62), (None, None)],
}
LEVY_BANDS = [
    (-15, 25, 10),
    (50_000, 100_000, 5),
    (50_010, 100_050, 3),
    (9, 1, 7),
    (10**7, 2**62, 2),
]


class _DataGenerator(random.Random):
    """Seeded row generator. IDs range from 1 to ``size``; a few foreign keys are orphaned."""

    def __init__(self, seed: int, size: int) -> None:
        super().__init__(seed)
        self.size = size

    def maybe(self, pool: list) -> object:
        return None if self.random() < 0.12 else self.choice(pool)

    def code(self) -> int:
        return self.choice([1, 2, 3, 3, 4, 4, 5, 5, 1, 2, 9, -1])

    def link(self) -> int:
        return 3 if self.random() < 1 / 3 else self.randint(1, self.size + 5)

    def catalogo(self) -> Rows:
        codes = [
            {
                "tabla": table,
                "codigo": code,
                "nombre": name,
                "porcentaje": self.maybe(PERCENTS),
            }
            for table, names in CODE_LIST_NAMES.items()
            for code, name in enumerate([*names, "Sin uso"], start=1)
        ]
        bands = [
            {
                "tabla": table,
                "codigo": code,
                "nombre": f"Banda {code}",
                "porcentaje": self.maybe(PERCENTS),
                "desde": low,
                "hasta": high,
                "monto": self.maybe(AMOUNTS),
                "vig_desde": self.maybe(EVENT_DATES[:18]),
                "vig_hasta": self.choice([None, self.choice(EVENT_DATES)]),
            }
            for table, bounds in BANDS.items()
            for code, (low, high) in enumerate(bounds)
        ]
        return codes + bands

    def persona(self, row_id: int) -> dict:
        return {
            "numrun": _make_national_id(row_id),
            "dvrun": self.choice(["0", "K", "k", ""]),
            **{
                n: self.maybe(NAMES)
                for n in ("pnombre", "snombre", "appaterno", "apmaterno")
            },
            "direccion": self.maybe(NAMES),
            "codcomuna": self.maybe([self.code()]),
            "telefono": self.maybe([0, 5550001]),
            "celular": self.maybe([5551002]),
            "mail": self.maybe(["", "a", "a@", "@b.example", "a@b@ñ.example", "a@ "]),
            "estado": self.maybe(["A"] * 8 + ["B", "a", "A ", ""]),
            "credito": self.maybe([1000] * 6 + [0, -1000, 1, INT_MAX]),
            "saldo": self.maybe([*_boundary_values(500, 800, 1000), INT_MIN, INT_MAX]),
            "renta": self.maybe(
                [*_boundary_values(150_000, 200_000, 400_000, 500_000, 900_000), 0, -1]
            ),
            "fecha_nacimiento": self.maybe(LIFE_EVENT_DATES),
            "fecha_inscripcion": self.maybe(LIFE_EVENT_DATES),
            **{
                n: self.maybe([self.code()])
                for n in ("cod_prof_ofic", "cod_tipo_cliente")
            },
            "carreraid": self.maybe([self.code()]),
            "numrut_t": self.maybe([_make_national_id(self.link())]),
        }

    def trabajador(self, row_id: int) -> dict:
        required_codes = (
            "id_sucursal",
            "id_escolaridad",
            "cod_afp",
            "cod_isapre",
            "cod_profesion",
        )
        optional_codes = ("id_ciudad", "id_categoria", "cod_tpcontrato")
        return {
            "numrut": _make_national_id(row_id),
            "dvrut": self.choice(["7", "K", ""]),
            "id_profesional": row_id,
            **{
                name: self.choice(NAMES)
                for name in ("nombre", "appaterno", "apmaterno")
            },
            "direccion": self.choice(["", "x" * 35, "x" * 34 + "ñ", " "]),
            "fecnac": self.maybe(LIFE_EVENT_DATES),
            "fecing": self.choice(LIFE_EVENT_DATES),
            "sueldo": self.choice(SALARIES),
            "comision": self.maybe(_parse_decimals("0 0.05 0.10 -0.25 9999.99")),
            **{name: self.code() for name in required_codes},
            **{name: self.maybe([self.code()]) for name in optional_codes},
            "numrut_sup": self.maybe([_make_national_id(self.neighbour(row_id))]),
        }

    def neighbour(self, row_id: int) -> int:
        """Pick a parent ID, usually the next ID to form long chains, sometimes a cycle or hub."""
        return self.choice([row_id + 1] * 7 + [row_id, max(row_id - 3, 1), self.link()])

    def est_civil(self, row_id: int) -> dict:
        worker, status = divmod(row_id * 7, 18)
        return {
            "numrut_t": _make_national_id(worker + 5),
            "id_estcivil": status // 3 + 1,
            "fecini_estcivil": self.choice(EVENT_DATES[-9:]),
            "fecter_estcivil": self.choice([None, None, None, *EVENT_DATES[-9:]]),
        }

    def empresa(self, row_id: int) -> dict:
        # Each pair of companies shares a seed to simulate duplicate registrations.
        pair_rng = _DataGenerator(row_id // 2, self.size)
        return {
            "cod_empresa": row_id,
            "rut_empresa": pair_rng.maybe([_make_national_id(row_id // 2)]),
            "dv_empresa": pair_rng.maybe(["1", "k"]),
            "nombre_empresa": f"{pair_rng.choice(NAMES) * 5}{row_id // 2}{self.choice(['', '', ' '])}",
            "iva_declarado": pair_rng.maybe(
                _parse_decimals("0.5 -0.5 49.5 1234.49 9999999999999999.99")
            ),
            "fecha_iniciacion_actividades": pair_rng.maybe(LIFE_EVENT_DATES),
            "cod_sector": self.code(),
            "cod_comuna": self.code(),
        }

    def producto(self, row_id: int) -> dict:
        return {
            "codproducto": row_id,
            "descripcion": self.maybe(DESCRIPTIONS),
            "vunitario": self.maybe([*AMOUNTS, 50, INT_MAX, INT_MIN]),
            "valorcompradolar": self.maybe(
                _parse_decimals("0 0.75 5.5 7 10 100 -0.5 -10 999999.99")
            ),
            "totalstock": self.maybe(
                [*_boundary_values(40, 60, 80), 100_000, *[0, -2] * 7]
            ),
            "procedencia": self.maybe(["I", "I", "i", "N", "I ", ""]),
            "codproducto_rel": self.maybe([self.neighbour(row_id)]),
            "ejemplares": self.maybe(
                [[], [None], [1], [1, 1, 2], [2, None, 3], list(range(1, 9))]
            ),
        }

    def propiedad(self, row_id: int) -> dict:
        return {
            "nro_propiedad": row_id,
            "direccion_propiedad": self.choice(NAMES),
            "superficie": self.choice(_parse_decimals("0 -50 30 33.33 70.01 999.99")),
            "nro_dormitorios": self.maybe([1, -1]),
            "valor_arriendo": self.choice(
                [0, -1, 150_001, 300_000, 900_000, 2_000_000]
            ),
            "id_tipo_propiedad": self.code(),
            "id_comuna": self.code(),
            "numrut_emp": self.maybe([_make_national_id(self.link())]),
            "numrun_cli": self.maybe([_make_national_id(self.link())]),
            "fecini_arriendo": self.maybe(EVENT_DATES[-6:]),
            "fecter_arriendo": self.choice([None, *EVENT_DATES[-3:]]),
        }

    def tarjeta(self, row_id: int) -> dict:
        limit_cols = (
            "cupo_compra",
            "cupo_super_avance",
            "cupo_disp_compra",
            "cupo_disp_sp_avance",
        )
        return {
            "nro_tarjeta": row_id,
            "numrun": _make_national_id(self.link()),
            "fecha_solic_tarjeta": self.choice(EVENT_DATES),
            "dia_pago_mensual": self.choice([0, 1, 15, 30, 31, 32, INT_MIN, INT_MAX]),
            **{name: self.choice([*AMOUNTS, 10**15 + 1]) for name in limit_cols},
        }

    def transaccion(self, row_id: int) -> dict:
        return {
            "nro_tarjeta": self.link(),
            "nro_transaccion": self.randint(1, 4),
            "fecha_transaccion": self.choice(EVENT_DATES),
            "monto_transaccion": self.choice([*AMOUNTS, 10**15]),
            "total_cuotas_transaccion": self.choice([0, 1, 3]),
            "monto_total_transaccion": self.choice(AMOUNTS),
            "cod_tptran_tarjeta": self.choice([101, 101, 102, 102, 103, 103, 104]),
            "id_sucursal": self.code(),
        }

    def cuota(self, row_id: int) -> dict:
        # Seed by instalment key so that rows with the same key are exact duplicates.
        key = self._instalment()
        key_rng = _DataGenerator(hash(tuple(key.values())), self.size)
        return {
            **key,
            "fecha_venc_cuota": key_rng.choice(EVENT_DATES),
            "valor_cuota": key_rng.choice(FEES),
        }

    def pago(self, row_id: int) -> dict:
        payment = {
            "fecha_pago": self.maybe(EVENT_DATES),
            "monto_pagado": self.maybe(FEES),
        }
        return {"nro_pago": row_id, **self._instalment(), **payment}

    def _instalment(self) -> dict:
        key_values = self.link(), self.randint(1, 4), self.randint(1, 2)
        return dict(zip(("nro_tarjeta", "nro_transaccion", "nro_cuota"), key_values))

    def comprobante(self, row_id: int) -> dict:
        days_overdue = self.choice(_boundary_values(0, 30, 90))
        return {
            "folio": row_id,
            "tipo": self.choice(["FACTURA", "TICKET"] * 5 + ["factura", "TICKET "]),
            "fecha": self.maybe(EVENT_DATES),
            "f_vencimiento": self.maybe([date(2025, 7, 15) - timedelta(days_overdue)]),
            "numrun_cli": self.maybe([_make_national_id(self.link())]),
            "dvrun_cli": self.maybe(["5", ""]),
            "numrut_t": self.maybe([_make_national_id(self.link())]),
            **{
                n: self.maybe([*AMOUNTS, INT_MAX])
                for n in ("neto", "total", "valor_comision")
            },
            "iva": self.maybe([*AMOUNTS, INT_MIN, -9_999_999]),
            "codpago": self.maybe([self.code()]),
            "estado": self.maybe(["EM", "EM", "EM", "PA", "NC", "em", "", "AN"]),
        }

    def prestamo(self, row_id: int) -> dict:
        # Seed by loan ID so that records for the same loan differ only in due and return dates.
        loan_id = self.choice([row_id, row_id, self.link()])
        loan_rng = _DataGenerator(loan_id, self.size)
        return {
            "prestamoid": loan_id,
            "libroid": loan_rng.maybe([loan_rng.link()]),
            "ejemplarid": loan_rng.maybe([1, 1, 2, 3, 99]),
            "empleadoid": loan_rng.maybe([120, 150, 180, 190]),
            "alumnoid": loan_rng.maybe([_make_national_id(loan_rng.link())]),
            "fecha_inicio": loan_rng.maybe([*EVENT_DATES, *EVENT_DATES[6:12] * 3]),
            "fecha_termino": self.maybe([loan_rng.choice(EVENT_DATES)]),
            "fecha_entrega": self.maybe(
                [loan_rng.choice(EVENT_DATES), self.choice(EVENT_DATES)]
            ),
        }

    def asesoria(self, row_id: int) -> dict:
        return {
            "id_profesional": self.link(),
            "cod_empresa": self.choice([self.link(), self.link(), self.link(), 8, 10]),
            "honorario": self.maybe([*FEES * 5, 10**15]),
            "inicio_asesoria": self.choice(EVENT_DATES),
            "fin_asesoria": self.maybe([*EVENT_DATES, date(24, 3, 1)]),
        }

    def asesoria_carga(self, row_id: int) -> dict:
        return {
            "linea": row_id,
            "lote": self.choice([-1, 2, 10]),
            "recibido": datetime(2025, 6, self.randint(4, 6), self.choice([0, 23])),
            "id_profesional": self.maybe([self.link()]),
            "cod_empresa": self.maybe([self.link()]),
            "honorario": self.maybe(RAW_FEES),
            "inicio_asesoria": self.maybe(RAW_DATES),
            "fin_asesoria": self.maybe(RAW_DATES),
        }

    def orders(self, row_id: int) -> dict:
        return {
            "o_orderkey": row_id,
            "o_totalprice": self.maybe([0.0, 10.25, nan, -inf]),
        }

    def lineitem(self, row_id: int) -> dict:
        amount_cols = ("l_extendedprice", "l_discount", "l_tax")
        values = {
            name: self.maybe([0.0, 0.25, 0.5, 0.125, nan, inf, -inf])
            for name in amount_cols
        }
        return {"l_orderkey": self.link(), **values}


def _make_national_id(row_id: int) -> int:
    """Map a row ID to a unique, possibly negative, national ID of up to 13 digits."""
    return row_id + [0, 10**3, 10**7, 10**9, 10**12, -(10**6), 10**7][row_id % 7]


def generate_edge_case_tables(seed: int, size: int = 120) -> dict[str, Rows]:
    """Generate all input tables, with ``size`` rows per entity table and more per event table."""
    generator = _DataGenerator(seed, size)
    entity_factors = dict.fromkeys(
        ("persona", "trabajador", "empresa", "producto", "orders"), 1
    )
    small_event_factors = dict.fromkeys(
        ("est_civil", "propiedad", "tarjeta", "lineitem"), 3
    )
    large_event_factors = dict.fromkeys(
        ("comprobante", "prestamo", "asesoria", "asesoria_carga"), 10
    )
    tables = {
        table: [
            getattr(generator, table)(row_id) for row_id in range(1, size * factor + 1)
        ]
        for table, factor in (
            entity_factors | small_event_factors | large_event_factors
        ).items()
    }
    for table in ("prestamo", "asesoria"):
        tables[table] += generator.choices(tables[table], k=size)
    tables["catalogo"] = generator.catalogo()
    for table, factor in {"transaccion": 3, "cuota": 6, "pago": 12}.items():
        rows = [
            getattr(generator, table)(row_id) for row_id in range(1, size * factor + 1)
        ]
        tables[table] = rows + generator.choices(rows, k=size)
    band_cols = ("tramo_inf_av_sav", "tramo_sup_av_sav", "porc_aporte")
    return tables | {
        "tramo_aporte": [dict(zip(band_cols, band)) for band in LEVY_BANDS]
    }

"""Rebuild each business's tables from the inputs, enforcing that business's constraints.

Child tables are validated against the rows loaded into their parents, so rejections cascade.
Independent tables are loaded concurrently.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from cuadre.execution import run_concurrently
from cuadre.functions.columns import all_of, all_not_null
from cuadre.functions.text import empty_as_null
from cuadre.loading.constrained import (
    build_code_list_constraints,
    build_load_report,
    load_table,
    primary_key,
)
from cuadre.operators.constraints import Check, ForeignKey, Unique
from cuadre.operators.statistics import compute_exact_profile
from cuadre.rules import customer_status, document_status, within_fee_limit
from cuadre.sources.code_lists import CodeLookups
from cuadre.sources.inputs import Inputs
from cuadre.sources.planning import analyze
from cuadre.sources.schemas import ENGAGEMENT_KEY
from cuadre.sources.warehouse import Warehouse


def rebuild_consulting_schema(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the consultancy's companies, professionals and engagements; return a load report."""
    inputs = Inputs(spark, data_dir)
    load = partial(load_table, Warehouse(spark, output_dir).schema("consulting"))

    catalogue = load("catalogo", inputs.table("catalogo"))
    codes = CodeLookups(catalogue.rows)

    company_rules = build_code_list_constraints(
        codes, cod_sector="sector", cod_comuna="comuna"
    )
    staff_rules = build_code_list_constraints(
        codes,
        cod_profesion="profesion",
        cod_afp="afp",
        cod_isapre="isapre",
        id_ciudad="comuna",
        cod_tpcontrato="tipo_contrato",
    )
    company_rules.append(primary_key(inputs.companies, "cod_empresa"))
    staff_rules.append(primary_key(inputs.staff, "numrut"))
    companies, staff = run_concurrently(
        spark,
        [
            partial(load, "empresa", inputs.companies, company_rules),
            partial(load, "trabajador", inputs.staff, staff_rules, "sueldo"),
        ],
    )

    engagement_rules = [
        Check("missing", all_not_null("fin_asesoria", "honorario")),
        within_fee_limit(),
        staff.parent_of("id_profesional", key="id_profesional"),
        companies.parent_of("cod_empresa", key="cod_empresa"),
        Unique("duplicate", ENGAGEMENT_KEY, prefer=["honorario", "fin_asesoria"]),
    ]
    engagements = load("asesoria", inputs.engagements, engagement_rules, "honorario")
    return build_load_report([catalogue, companies, staff, engagements])


def rebuild_staff_schema(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the ticket seller's tables and compute their statistics; return a load report."""
    inputs = Inputs(spark, data_dir)
    schema = Warehouse(spark, output_dir).schema("ticket_sales")
    load = partial(load_table, schema)

    catalogue = load("catalogo", inputs.table("catalogo"))
    codes = CodeLookups(catalogue.rows)

    staff_rules = build_code_list_constraints(
        codes,
        cod_afp="afp",
        cod_isapre="isapre",
        id_escolaridad="escolaridad",
        id_ciudad="comuna",
        id_categoria="categoria",
    )
    staff_rules.append(primary_key(inputs.staff, "numrut"))
    staff = load("trabajador", inputs.staff, staff_rules, "sueldo")

    worker_fk = staff.parent_of("numrut_t", key="numrut")
    has_full_name = all_of(
        empty_as_null(c).isNotNull() for c in ("pnombre", "appaterno", "apmaterno")
    )
    has_sale_fields = all_not_null("numrut_t", "fecha", "total", "numrun_cli")
    history_rules = [
        worker_fk,
        *build_code_list_constraints(codes, id_estcivil="estado_civil"),
    ]
    dependant_rules = [worker_fk, Check("missing", has_full_name)]
    ticket_rules = [worker_fk, Check("missing", has_sale_fields)]
    dependants = inputs.people.filter(isnotnull("numrut_t"))
    child_tables = run_concurrently(
        spark,
        [
            partial(load, "est_civil", inputs.marital_history, history_rules),
            partial(load, "asignacion_familiar", dependants, dependant_rules),
            partial(load, "tickets_concierto", inputs.tickets, ticket_rules, "total"),
        ],
    )

    tables = [catalogue, staff, *child_tables]
    statistics = compute_exact_profile({table.name: table.rows for table in tables})
    schema.table("column_statistics").publish(statistics)
    analyze(spark, *[schema.catalog_table(table.name).name for table in tables])
    return build_load_report(tables)


def rebuild_customer_schemas(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the customer, invoice, card and property tables; return a load report."""
    inputs = Inputs(spark, data_dir)
    codes = inputs.codes
    load = partial(load_table, Warehouse(spark, output_dir).schema("customers"))

    people_code_rules = build_code_list_constraints(
        codes,
        codcomuna="comuna",
        cod_prof_ofic="profesion",
        cod_tipo_cliente="tipo_cliente",
    )
    people_rules = [
        customer_status(),
        *people_code_rules,
        primary_key(inputs.people, "numrun"),
    ]
    people = load("persona", inputs.people, people_rules, "saldo")

    worker_keys = inputs.staff.select("numrut")
    customer_fk = people.parent_of("numrun_cli", key="numrun")
    invoice_rules = [
        document_status(),
        customer_fk,
        ForeignKey("unknown_numrut_t", "numrut_t", worker_keys),
    ]
    card_rules = [people.parent_of("numrun", key="numrun")]
    property_rules = [
        *build_code_list_constraints(
            codes, id_tipo_propiedad="tipo_propiedad", id_comuna="comuna"
        ),
        ForeignKey("unknown_numrut_emp", "numrut_emp", worker_keys),
        customer_fk,
    ]
    child_tables = run_concurrently(
        spark,
        [
            partial(load, "factura", inputs.invoices, invoice_rules, "total"),
            partial(load, "tarjeta", inputs.cards, card_rules, "cupo_compra"),
            partial(
                load, "propiedad", inputs.properties, property_rules, "valor_arriendo"
            ),
        ],
    )
    return build_load_report([people, *child_tables])

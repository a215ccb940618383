"""Load tables whose declared schema differs from the source schema."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from cuadre.sources.inputs import Inputs
from cuadre.sources.warehouse import Warehouse

EMPLOYEE_COLUMNS = """
    numrut bigint, dvrut string, appaterno string, apmaterno string, nombre string,
    foto binary DEFAULT X'', celular string, fecnac date, fecing date, sueldo int
"""
# Columns available when an employee is hired.
HIRING_COLUMNS = (
    "sueldo",
    "fecing",
    "nombre",
    "apmaterno",
    "appaterno",
    "dvrut",
    "numrut",
)

SALES_COLUMNS = "folio bigint, tipo string, fecha date, total int"


def load_with_defaults(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load hiring data into the employee table, filling missing columns with their defaults.

    Returns the table with each photo replaced by its size in bytes.
    """
    table = Warehouse(spark, output_dir).catalog_table("employees")
    employees = table.rebuild(
        EMPLOYEE_COLUMNS, Inputs(spark, data_dir).staff.select(*HIRING_COLUMNS)
    )
    return employees.withColumn("foto", length("foto")).withColumnRenamed(
        "foto", "foto_bytes"
    )


def add_column_and_append(
    spark: SparkSession,
    data_dir: str,
    *,
    commission_since: date = date(2025, 1, 1),
    output_dir: str | None = None,
) -> DataFrame:
    """Build the sales ledger, recording commissions only on or after ``commission_since``.

    The commission column is added after loading earlier and undated sales, without rewriting them.
    """
    sales = Inputs(spark, data_dir).sales
    sale_date = col("fecha")
    earlier_sales = sales.filter(sale_date.isNull() | (sale_date < commission_since))
    later_sales = sales.filter(sale_date >= commission_since)

    ledger = Warehouse(spark, output_dir).catalog_table("sales_ledger")
    ledger.recreate(SALES_COLUMNS)
    ledger.insert(earlier_sales.select(ledger.read().columns))
    ledger.add_column("valor_comision int")
    ledger.insert(later_sales.select(ledger.read().columns))
    return ledger.read()

"""Worker directory and surname lookups."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, upper

from cuadre.functions.columns import fill_null
from cuadre.functions.display import aligned_pesos, aligned_rut
from cuadre.functions.text import joined
from cuadre.operators.layout import range_partition_and_sort
from cuadre.sources.code_lists import CodeLookups
from cuadre.sources.inputs import Inputs
from cuadre.sources.tables import StoredTable
from cuadre.sources.warehouse import Warehouse

_LOOKUP_COLUMNS = ("numrut", "dvrut", "nombre", "appaterno", "apmaterno", "sueldo")


def list_workers(
    staff: DataFrame, codes: CodeLookups, min_salary: int, max_salary: int
) -> DataFrame:
    """Return workers in the salary range, sorted by city descending, then salary ascending."""
    return (
        staff.filter(col("sueldo").between(min_salary, max_salary))
        .join(codes.lookup("comuna", "id_ciudad", name="city"), "id_ciudad", "left")
        .join(
            codes.lookup("categoria", "id_categoria", name="worker_type"),
            "id_categoria",
            "left",
        )
        .withColumn("city", upper("city"))
        .orderBy(fill_null("city", "ZZZZ").desc(), "sueldo", "numrut")
        .select(
            upper(joined("nombre", "appaterno", "apmaterno")).alias("name"),
            aligned_rut("numrut", "dvrut").alias("rut"),
            upper("worker_type").alias("worker_type"),
            fill_null("city", "SIN CIUDAD").alias("city"),
            aligned_pesos("sueldo").alias("salary"),
        )
    )


def worker_directory(
    spark: SparkSession,
    data_dir: str,
    *,
    min_salary: int = 650_000,
    max_salary: int = 3_000_000,
) -> DataFrame:
    """List the workers in a salary range with their type and city, where available."""
    inputs = Inputs(spark, data_dir)
    return list_workers(inputs.staff, inputs.codes, min_salary, max_salary)


def _get_search_table(
    inputs: Inputs, table: StoredTable, apply_layout: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the staff search table, rebuilding it only if the source files have changed."""
    revision = inputs.revision("trabajador")
    if any(revision in version.changes for version in table.versions.current()):
        return table.read()
    return table.publish(apply_layout(inputs.staff), changes=[revision])


def find_by_second_surname(staff: DataFrame, surname: str | None) -> DataFrame:
    """Filter workers by exact second surname, or return all workers if ``surname`` is None."""
    if surname is not None:
        staff = staff.filter(col("apmaterno") == surname)
    return staff.select(*_LOOKUP_COLUMNS)


def surname_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    surname: str | None = "PEREZ",
    output_dir: str | None = None,
) -> DataFrame:
    """Look up workers by second surname in a sorted staff table that is reused across lookups."""
    sorted_staff = _get_search_table(
        Inputs(spark, data_dir),
        Warehouse(spark, output_dir).table("staff_by_second_surname"),
        lambda staff: range_partition_and_sort(staff, ["apmaterno"]),
    )
    return find_by_second_surname(sorted_staff, surname)


def with_search_key(staff: DataFrame) -> DataFrame:
    """Add the upper-cased first surname as ``search_key``.

    Data skipping works on a stored column, but not on an ``upper()`` expression.
    """
    return staff.withColumn("search_key", upper("appaterno"))


def find_by_search_key(keyed_staff: DataFrame, surname: str) -> DataFrame:
    matches_surname = col("search_key") == upper(lit(surname))
    return keyed_staff.filter(matches_surname).select(*_LOOKUP_COLUMNS)


def surname_lookup_ignore_case(
    spark: SparkSession,
    data_dir: str,
    *,
    surname: str = "romero",
    output_dir: str | None = None,
) -> DataFrame:
    """Look up workers by first surname, ignoring case, in a sorted table reused across lookups."""
    sorted_staff = _get_search_table(
        Inputs(spark, data_dir),
        Warehouse(spark, output_dir).table("staff_by_first_surname"),
        lambda staff: range_partition_and_sort(with_search_key(staff), ["search_key"]),
    )
    return find_by_search_key(sorted_staff, surname)

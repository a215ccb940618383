"""Primary and foreign key audits. Each pre-aggregates by key, so hot keys do not cause skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_join, col, isnotnull, lit, when

from cuadre.functions.columns import all_not_null
from cuadre.operators.constraints import find_orphan_keys, find_duplicate_or_null_keys
from cuadre.operators.rows import union_all
from cuadre.operators.skew import join_dimension
from cuadre.reports.library.stock import explode_copies
from cuadre.sources.inputs import Inputs
from cuadre.sources.schemas import ENGAGEMENT_KEY

PRIMARY_KEYS = {
    "asesoria": ENGAGEMENT_KEY,
    "prestamo": ("prestamoid",),
    "empresa": ("rut_empresa",),
}

# Maps each child column to the parent column that it references.
FOREIGN_KEYS = {
    "asesoria.id_profesional": "trabajador.id_profesional",
    "asesoria.cod_empresa": "empresa.cod_empresa",
    "comprobante.numrun_cli": "persona.numrun",
    "comprobante.numrut_t": "trabajador.numrut",
    "prestamo.alumnoid": "persona.numrun",
    "prestamo.libroid": "producto.codproducto",
    "producto.codproducto_rel": "producto.codproducto",
    "tarjeta.numrun": "persona.numrun",
    "trabajador.numrut_sup": "trabajador.numrut",
}


def format_key(key_cols: Sequence[str]) -> Column:
    """Format a key as a string like ``5|7|2024-01-31``, so keys of any type can share a column."""
    return array_join(
        array(*[col(name).cast("string") for name in key_cols]), "|", "null"
    )


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary key values that are duplicated or contain a null."""
    inputs = Inputs(spark, data_dir)
    return union_all(
        find_duplicate_or_null_keys(inputs.table(table), key_cols).select(
            lit(table).alias("table_name"),
            format_key(key_cols).alias("key_value"),
            "row_count",
            when(all_not_null(*key_cols), "repeated")
            .otherwise("null")
            .alias("problem"),
        )
        for table, key_cols in PRIMARY_KEYS.items()
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign key values, including those of self-referencing keys."""
    inputs = Inputs(spark, data_dir)
    return union_all(
        find_orphan_keys(
            inputs.column(child, "missing_id"),
            ["missing_id"],
            inputs.column(parent, "id"),
        ).select(lit(child).alias("child_column"), "missing_id", "row_count")
        for child, parent in FOREIGN_KEYS.items()
    )


def find_unknown_copies(loans: DataFrame, products: DataFrame) -> DataFrame:
    """Find loaned copies missing from ``products``, and flag whether the book itself exists."""
    orphan_copies = find_orphan_keys(
        loans, ["libroid", "ejemplarid"], explode_copies(products)
    )
    books = products.select(col("codproducto").alias("libroid"), "codproducto")
    return join_dimension(
        orphan_copies, books, "libroid", "left", sample_from=loans
    ).select(
        "libroid",
        "ejemplarid",
        col("row_count").alias("loan_rows"),
        isnotnull("codproducto").alias("book_exists"),
    )


def check_loan_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loaned copies that are not in the library's inventory."""
    inputs = Inputs(spark, data_dir)
    return find_unknown_copies(inputs.loans, inputs.products)

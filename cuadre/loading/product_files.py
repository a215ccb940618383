"""Load product lists from delimited text files."""

from pyspark.sql import DataFrame, SparkSession

from cuadre.sources.delimited import read_delimited
from cuadre.sources.warehouse import Warehouse

# Product file schema, in field order.
PRODUCT_FILE_COLUMNS = """
    codproducto bigint, descripcion string, vunitario int, valorcompradolar decimal(8,2),
    totalstock int, procedencia string
"""


def load_product_files(
    spark: SparkSession, files_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Atomically load a directory of headerless product files into a typed table."""
    products = read_delimited(spark, files_dir, PRODUCT_FILE_COLUMNS)
    return Warehouse(spark, output_dir).table("product_list").publish(products)

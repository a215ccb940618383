"""Row-level updates that publish a new table version."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id

from cuadre.functions.columns import any_of
from cuadre.operators.layout import range_partition_and_sort
from cuadre.operators.rows import update_where
from cuadre.sources.inputs import Inputs
from cuadre.sources.partitions import PartitionedTable
from cuadre.sources.schemas import INPUT_SCHEMAS
from cuadre.sources.warehouse import Warehouse

PRODUCTS = "products"


class Relink(NamedTuple):
    """Links product codes from ``first`` (unbounded if None) through ``last`` to ``target``."""

    first: int | None
    last: int
    target: int

    def covers(self) -> Column:
        code = col("codproducto")
        return (
            code <= self.last
            if self.first is None
            else code.between(self.first, self.last)
        )


# The two product code ranges and the related product assigned to each.
RELINKS = (Relink(None, 10, 11), Relink(12, 26, 27))

BALANCES_VIEW = """
    CREATE OR REPLACE TEMPORARY VIEW balances_by_status AS
    SELECT estado, count(*) AS customers, coalesce(sum(saldo), 0) AS balance
    FROM customer_accounts
    GROUP BY estado
"""


def get_products_table(warehouse: Warehouse, products: DataFrame) -> PartitionedTable:
    """Return the product table, range-partitioned by code, loading ``products`` on first use."""
    schema = f"{INPUT_SCHEMAS['producto']}, code_range int"
    table = warehouse.partitioned_table(
        PRODUCTS, "code_range", schema, sort_by=["codproducto"]
    )
    if not table.exists():
        partitioned = range_partition_and_sort(products, ["codproducto"])
        table.publish(
            partitioned.withColumn("code_range", spark_partition_id()), rebalance=False
        )
    return table


def apply_relinks(table: PartitionedTable, relinks: Sequence[Relink]) -> None:
    """Apply the relinks in order as one commit, rewriting only the affected partitions."""

    def update_links(products: DataFrame) -> DataFrame:
        for link in relinks:
            products = update_where(
                products, link.covers(), {"codproducto_rel": link.target}
            )
        return products

    table.update(any_of(link.covers() for link in relinks), update_links)


def relink_products(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Update the related product for two ranges of product codes in a single commit."""
    table = get_products_table(
        Warehouse(spark, output_dir), Inputs(spark, data_dir).products
    )
    apply_relinks(table, RELINKS)
    return table.read().select(
        "codproducto", "descripcion", "vunitario", "codproducto_rel"
    )


def block_overdrawn(people: DataFrame) -> DataFrame:
    """Block active accounts whose balance exceeds their credit limit."""
    is_overdrawn = (col("estado") == "A") & (col("saldo") > col("credito"))
    return update_where(people, is_overdrawn, {"estado": "B"})


def view_follows_table(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Block overdrawn accounts, and return balances by status before and after the update.

    The view is defined once, over a table alias. It is stored as SQL text and resolved on every
    read, so it reflects table versions published later.
    """
    warehouse = Warehouse(spark, output_dir)
    accounts = warehouse.catalog_table("accounts")
    accounts.create_from(Inputs(spark, data_dir).people)
    accounts.alias("customer_accounts")
    spark.sql(BALANCES_VIEW)

    def read_balances(stage: str) -> DataFrame:
        return spark.table("balances_by_status").select(lit(stage).alias("stage"), "*")

    before = warehouse.table("balances_before_blocking").publish(
        read_balances("before")
    )
    accounts.publish(block_overdrawn(accounts.read()))
    return before.unionByName(read_balances("after"))

"""Stock alerts, stock by product family and in-stock substitutes."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, lit, upper, when

from cuadre.functions.display import decimal_comma, pesos
from cuadre.functions.money import raised_by, total, whole
from cuadre.functions.text import joined, title_case
from cuadre.operators.chains import resolve_chains
from cuadre.operators.skew import join_dimension
from cuadre.sources.inputs import Inputs

# Stock level above which a product is discounted, and the discount percentage.
SURPLUS_STOCK, SURPLUS_DISCOUNT = 80, 10
# Placeholder for a null cost or stock level.
NO_RECORD = "Sin registro"


def flag_imported_shoes(
    products: DataFrame, exchange_rate: Decimal, low_stock: int, high_stock: int
) -> DataFrame:
    """Return imported shoes with costs, stock alerts and offers, by product code descending.

    ``exchange_rate`` is in pesos per dollar.
    """
    stock = col("totalstock")
    cost_usd = col("valorcompradolar")
    cost_pesos = joined(
        pesos(whole(cost_usd * Decimal(str(exchange_rate)))), lit("PESOS")
    )
    alert = (
        when(stock.isNull(), NO_RECORD)
        .when(stock < low_stock, "¡ALERTA stock muy bajo!")
        .when(stock <= high_stock, "¡Reabastecer pronto!")
        .otherwise("OK")
    )
    discounted_price = pesos(raised_by("vunitario", -SURPLUS_DISCOUNT))
    return (
        products.filter(
            (upper("procedencia") == "I") & upper("descripcion").contains("ZAPATO")
        )
        .orderBy(desc("codproducto"))
        .select(
            "codproducto",
            title_case("descripcion").alias("description"),
            joined(decimal_comma(cost_usd), lit("USD")).alias("cost_usd"),
            when(cost_usd.isNull(), NO_RECORD)
            .otherwise(cost_pesos)
            .alias("cost_pesos"),
            stock.alias("stock"),
            alert.alias("alert"),
            when(stock > SURPLUS_STOCK, discounted_price)
            .otherwise("N/A")
            .alias("offer"),
        )
    )


def product_stock_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    exchange_rate: Decimal = Decimal("947.35"),
    low_stock: int = 40,
    high_stock: int = 60,
) -> DataFrame:
    """Report the cost in pesos, low-stock alerts and surplus discounts for imported shoes."""
    products = Inputs(spark, data_dir).products
    return flag_imported_shoes(products, exchange_rate, low_stock, high_stock)


def _build_product_links(products: DataFrame) -> DataFrame:
    return products.select(
        col("codproducto").alias("node"),
        col("codproducto_rel").alias("link"),
        "totalstock",
    )


def find_product_families(products: DataFrame) -> DataFrame:
    """Return each product with its family's ID, size and total stock.

    A family is a connected component of related products, identified by its lowest product code.
    """
    members = resolve_chains(_build_product_links(products))
    families = members.groupBy("last").agg(
        F.min("node").alias("family_id"),
        count("*").alias("family_size"),
        total("totalstock").alias("family_stock"),
    )
    return join_dimension(members, families, "last").select(
        col("node").alias("codproducto"), "family_id", "family_size", "family_stock"
    )


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group related products into families and sum each family's stock."""
    return find_product_families(Inputs(spark, data_dir).products)


def find_substitutes(products: DataFrame) -> DataFrame:
    """Follow each out-of-stock product's links to the first in-stock product, if any.

    In-stock products are excluded from the traversal, so a chain ends as soon as it links to one.
    """
    stock = col("totalstock")
    chains = resolve_chains(
        _build_product_links(products.filter(stock.isNull() | (stock <= 0)))
    )
    in_stock = products.filter(stock > 0).select(
        col("codproducto").alias("unknown"), stock.alias("substitute_stock")
    )
    has_substitute = isnotnull("substitute_stock")
    return join_dimension(
        chains.filter(stock <= 0), in_stock, "unknown", "left"
    ).select(
        col("node").alias("codproducto"),
        when(has_substitute, col("unknown")).alias("substitute_id"),
        when(has_substitute, col("steps") + 1).cast("int").alias("hops"),
        "substitute_stock",
    )


def substitute_in_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the nearest related in-stock product for each out-of-stock product."""
    return find_substitutes(Inputs(spark, data_dir).products)

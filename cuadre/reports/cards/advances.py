"""The levy on cash advances."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, count, count_if

from cuadre.functions.dates import truncate_to_month
from cuadre.functions.money import percent_of, total, whole
from cuadre.operators.bands import with_bands
from cuadre.rules import CASH_ADVANCE, SUPER_ADVANCE
from cuadre.sources.inputs import Inputs


def is_advance() -> Column:
    return col("cod_tptran_tarjeta").isin(CASH_ADVANCE, SUPER_ADVANCE)


def compute_advance_levies(transactions: DataFrame, levy_bands: DataFrame) -> DataFrame:
    """Compute monthly totals, charging each advance the highest rate of its matching amount bands.

    Duplicate rows are dropped. The levy is rounded per advance.
    """
    bands = levy_bands.select("tramo_inf_av_sav", "tramo_sup_av_sav", "porc_aporte")
    advances = transactions.filter(is_advance()).distinct()
    rate = array_max("bands.rate")
    return (
        with_bands(advances, bands.toDF("low", "high", "rate"), "monto_transaccion")
        .groupBy(truncate_to_month("fecha_transaccion").alias("levy_month"))
        .agg(
            count("*").alias("advances"),
            count_if(col("cod_tptran_tarjeta") == SUPER_ADVANCE).alias(
                "super_advances"
            ),
            count_if(rate.isNull()).alias("unbanded"),
            total("monto_transaccion").alias("amount"),
            total(
                whole(percent_of("monto_transaccion", rate.cast("decimal(10,0)")))
            ).alias("levy"),
        )
    )


def cash_advance_levy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total each month's cash advances and the levy that is due on them."""
    inputs = Inputs(spark, data_dir)
    return compute_advance_levies(inputs.transactions, inputs.table("tramo_aporte"))

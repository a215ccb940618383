"""Approximate engagement statistics computed from sketches and samples."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    date_format,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    posexplode,
    year,
)

from cuadre.functions.dates import truncate_to_month
from cuadre.functions.money import total, whole
from cuadre.operators.statistics import SKETCH_PRECISION, pre_merge_sketches
from cuadre.parameters import require
from cuadre.reports.consulting.engagements import with_sector
from cuadre.sources.inputs import Inputs
from cuadre.sources.warehouse import Warehouse

PERCENTILES = (10, 25, 50, 75, 90, 99)
# KLL sketches of this size keep the normalised rank error within 0.08% for each group, with 99%
# confidence.
SKETCH_SIZE = 4_000


def sketch_professionals(engagements: DataFrame, companies: DataFrame) -> DataFrame:
    """Count engagements and build an HLL sketch of professionals per sector and start month."""
    enriched = with_sector(engagements, companies).withColumn(
        "month", truncate_to_month("inicio_asesoria")
    )
    group_keys = ["cod_sector", "month"]
    sketch = hll_sketch_agg("id_profesional", SKETCH_PRECISION)
    return (
        pre_merge_sketches(
            enriched, count("*").alias("jobs"), sketch.alias("sketch"), by=group_keys
        )
        .groupBy(group_keys)
        .agg(
            F.sum("jobs").alias("jobs"), hll_union_agg("sketch").alias("professionals")
        )
    )


def combine_sketches(monthly_sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into monthly, yearly and all-time distinct count estimates."""
    period_labels = array(
        date_format("month", "yyyy-MM"), date_format("month", "yyyy"), lit("all")
    )
    return (
        monthly_sketches.withColumn("period_label", explode(period_labels))
        .groupBy("cod_sector", "period_label")
        .agg(
            F.sum("jobs").alias("jobs"),
            hll_sketch_estimate(hll_union_agg("professionals")).alias(
                "professionals_estimate"
            ),
        )
    )


def approx_active_professionals(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish monthly HLL sketches and use them to estimate distinct professionals per sector."""
    inputs = Inputs(spark, data_dir)
    table = Warehouse(spark, output_dir).table("professional_sketches")
    sketches = table.publish(sketch_professionals(inputs.engagements, inputs.companies))
    return combine_sketches(sketches)


def estimate_fee_percentiles(engagements: DataFrame, companies: DataFrame) -> DataFrame:
    """Estimate fee percentiles per sector and start year. Each estimate is an observed fee."""
    probabilities = lit([percentile / 100 for percentile in PERCENTILES])
    priced_engagements = with_sector(
        engagements.filter(isnotnull("honorario")), companies
    )
    enriched = priced_engagements.withColumn("start_year", year("inicio_asesoria"))
    group_keys = ["cod_sector", "start_year"]
    sketch = kll_sketch_agg_bigint("honorario", SKETCH_SIZE)
    return (
        pre_merge_sketches(
            enriched, count("*").alias("jobs"), sketch.alias("sketch"), by=group_keys
        )
        .groupBy(group_keys)
        .agg(
            F.sum("jobs").alias("jobs"),
            kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("all"),
        )
        .withColumn("fees", kll_sketch_get_quantile_bigint("all", probabilities))
        .select("*", posexplode("fees").alias("position", "fee_estimate"))
        .withColumn("percent_point", get(lit(list(PERCENTILES)), "position"))
        .select("cod_sector", "start_year", "percent_point", "jobs", "fee_estimate")
    )


def approx_fee_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fee distribution per sector and year, as a guide for fee bands."""
    inputs = Inputs(spark, data_dir)
    return estimate_fee_percentiles(inputs.engagements, inputs.companies)


def extrapolate_sample(sample: DataFrame, percent: Decimal) -> DataFrame:
    """Extrapolate yearly engagement counts and fees from a ``percent`` percent sample."""

    def extrapolate(amount: Column) -> Column:
        return whole(amount / (percent / 100))

    return sample.groupBy(year("inicio_asesoria").alias("start_year")).agg(
        count("*").alias("sample_rows"),
        extrapolate(count("*")).alias("jobs_estimate"),
        extrapolate(total("honorario")).alias("fees_estimate"),
    )


def sampled_fee_statistics(
    spark: SparkSession,
    data_dir: str,
    *,
    percent: Decimal = Decimal(10),
    seed: int = 1,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish a random sample of the engagements and use it to estimate yearly totals."""
    require(0 < percent <= 100, "percent must be above 0 and at most 100")
    sample = Inputs(spark, data_dir).engagements.sample(
        fraction=float(percent) / 100, seed=seed
    )
    published_sample = (
        Warehouse(spark, output_dir).table("engagement_sample").publish(sample)
    )
    return extrapolate_sample(published_sample, percent)

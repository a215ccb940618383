"""Forecasting each sector's monthly fees.

Fees are modelled as a linear trend per sector, multiplied by a monthly seasonal factor. The factors
are shared across sectors, because small sectors are too noisy to estimate them separately.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    log,
    pmod,
    regr_intercept,
    regr_slope,
    regr_sxx,
    regr_sxy,
)

from cuadre.defaults import RUN_DATE
from cuadre.functions.columns import fill_null
from cuadre.functions.money import total
from cuadre.parameters import require
from cuadre.reports.consulting.engagements import select_company_sectors
from cuadre.sources.inputs import Inputs
from cuadre.sources.staging import stage


def build_monthly_history(
    engagements: DataFrame, companies: DataFrame, year: int
) -> DataFrame:
    """Sum fees by sector and start month before ``year``. Month 0 is January of ``year``."""
    start = col("inicio_asesoria")
    month = (F.year(start) - year) * 12 + F.month(start) - 1
    return (
        engagements.filter(start < date(year, 1, 1))
        .groupBy("cod_empresa", month.alias("month"))
        .agg(total("honorario").alias("fees"))
        .join(select_company_sectors(companies), "cod_empresa")
        .groupBy("cod_sector", "month")
        .agg(F.sum("fees").alias("fees"))
    )


def fit_seasonal_factors(history: DataFrame) -> list[float]:
    """Fit 12 seasonal factors (January first, centred on 1) to monthly totals across sectors.

    Growth is estimated year over year, so that the trend is not mistaken for seasonality.
    """
    log_fees = log("fees")
    monthly_stats = (
        history.groupBy("month")
        .agg(F.sum("fees").alias("fees"))
        .filter(col("fees") > 0)
        .groupBy(pmod("month", lit(12)))
        .agg(
            avg("month"),
            avg(log_fees),
            regr_sxx(log_fees, "month"),
            regr_sxy(log_fees, "month"),
        )
        .collect()
    )
    factors = np.ones(12)
    if monthly_stats:
        observed_months, mean_month, mean_log_fees, sxx, sxy = np.array(monthly_stats).T
        growth = sxy.sum() / sxx.sum() if sxx.any() else 0.0
        level = mean_log_fees - growth * mean_month
        factors[observed_months.astype(int)] = np.exp(level - level.mean())
    return factors.tolist()


def forecast_fees(
    history: DataFrame, factors: list[float], year: int, months: int
) -> DataFrame:
    """Forecast fees for ``months`` months from January of ``year``, floored at 0.

    The trend is fitted only to months with engagements, so that one mistyped year does not add
    a century of empty months. It is then scaled by the share of recent months with engagements.
    """
    month = col("month")
    seasonal_factor = get(lit(factors), pmod(month, lit(12)))
    adjusted_fees = col("fees") / seasonal_factor
    recent_months = least(-F.min(month), lit(12))
    forecast = (
        (col("level") + col("slope") * month) * seasonal_factor * col("active_share")
    )
    return (
        history.groupBy("cod_sector")
        .agg(
            coalesce(regr_intercept(adjusted_fees, month), avg(adjusted_fees)).alias(
                "level"
            ),
            fill_null(regr_slope(adjusted_fees, month), 0.0).alias("slope"),
            (count_if(month >= -12) / recent_months).alias("active_share"),
        )
        .withColumn("month", explode(lit(list(range(months)))))
        .select(
            "cod_sector",
            add_months(lit(date(year, 1, 1)), month).alias("forecast_month"),
            greatest(forecast, lit(0.0)).alias("forecast_fees"),
        )
    )


def sector_fee_forecast(
    spark: SparkSession, data_dir: str, *, months: int = 6, run_date: date = RUN_DATE
) -> DataFrame:
    """Forecast each sector's fees for the first months of this year from all earlier years."""
    require(months >= 1, "months must be at least 1")
    inputs = Inputs(spark, data_dir)
    history = stage(
        build_monthly_history(inputs.engagements, inputs.companies, run_date.year)
    )
    return forecast_fees(history, fit_seasonal_factors(history), run_date.year, months)

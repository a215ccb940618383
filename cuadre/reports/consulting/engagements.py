"""Shared transformations for the engagements table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.functions.columns import fill_null
from cuadre.functions.dates import Period
from cuadre.functions.money import rounded_mean
from cuadre.functions.text import full_name
from cuadre.operators.skew import join_dimension


def select_company_sectors(companies: DataFrame) -> DataFrame:
    return companies.select("cod_empresa", "cod_sector")


def with_sector(engagements: DataFrame, companies: DataFrame) -> DataFrame:
    """Add the company's ``cod_sector`` to each engagement, dropping unmatched rows."""
    return join_dimension(engagements, select_company_sectors(companies), "cod_empresa")


def fees_by_professional(engagements: DataFrame, period: Period) -> DataFrame:
    """Sum fees per professional for engagements ending in ``period``; null if all fees are null."""
    return (
        engagements.filter(period.contains("fin_asesoria"))
        .groupBy("id_profesional")
        .agg(F.sum("honorario").alias("fees"))
    )


def fee_aggregates() -> list[Column]:
    """Return sum, mean, min and max expressions for ``honorario``, treating nulls as 0."""
    fee = fill_null("honorario", 0)
    return [
        F.sum(fee).alias("total_fees"),
        rounded_mean(fee).alias("mean_fee"),
        F.min(fee).alias("min_fee"),
        F.max(fee).alias("max_fee"),
    ]


def format_name_surnames_first() -> Column:
    return full_name("appaterno", "apmaterno", "nombre").alias("name")

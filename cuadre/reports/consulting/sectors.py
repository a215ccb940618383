"""Sector reports: cross-sector professionals, fee rollups and adviser overlap."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    grouping,
    isnotnull,
    lit,
    sort_array,
    when,
    year,
)

from cuadre.defaults import RUN_DATE
from cuadre.functions.money import total
from cuadre.reports.consulting.engagements import (
    format_name_surnames_first,
    with_sector,
)
from cuadre.sources.code_lists import CodeLookups
from cuadre.sources.inputs import Inputs

# Sector codes.
BANKING, RETAIL = 3, 4


def find_cross_sector_professionals(
    engagements: DataFrame,
    staff: DataFrame,
    companies: DataFrame,
    codes: CodeLookups,
    run_date: date,
) -> DataFrame:
    """Find professionals with banking and retail engagements and a finished one in any sector.

    All engagements count towards sector membership, but only finished ones are totalled. Both are
    computed in a single aggregation, so the engagements are scanned once.
    """
    sectors = codes.lookup("sector", "cod_sector", name="sector")
    is_banking = col("cod_sector") == BANKING
    is_retail = col("cod_sector") == RETAIL
    is_finished = (col("fin_asesoria") <= run_date) & isnotnull("sector")
    totals = (
        with_sector(engagements, companies)
        .join(sectors, "cod_sector", "left")
        .groupBy("id_profesional")
        .agg(
            (bool_or(is_banking) & bool_or(is_retail) & bool_or(is_finished)).alias(
                "qualifies"
            ),
            count_if(is_banking & is_finished).alias("banking_jobs"),
            total("honorario", where=is_banking & is_finished).alias("banking_fees"),
            count_if(is_retail & is_finished).alias("retail_jobs"),
            total("honorario", where=is_retail & is_finished).alias("retail_fees"),
        )
        .filter("qualifies")
    )
    return (
        totals.join(staff, "id_profesional")
        .orderBy("id_profesional")
        .select(
            "id_profesional",
            format_name_surnames_first(),
            "banking_jobs",
            "banking_fees",
            "retail_jobs",
            "retail_fees",
            (col("banking_jobs") + col("retail_jobs")).alias("total_jobs"),
            (col("banking_fees") + col("retail_fees")).alias("total_fees"),
        )
    )


def cross_sector_professionals(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Report engagements and fees by sector for professionals in both banking and retail."""
    inputs = Inputs(spark, data_dir)
    return find_cross_sector_professionals(
        inputs.engagements, inputs.staff, inputs.companies, inputs.codes, run_date
    )


def roll_up_sector_fees(
    engagements: DataFrame, staff: DataFrame, companies: DataFrame
) -> DataFrame:
    """Aggregate fees by end year and profession, with yearly subtotals and a grand total.

    Engagements are pre-aggregated by professional and year, as the rollup triples its input rows.
    """
    sector = col("cod_sector")
    sector_filters = {
        "banking_fees": sector == BANKING,
        "retail_fees": sector == RETAIL,
        "other_fees": ~sector.isin(BANKING, RETAIL),
    }
    yearly_fees = (
        with_sector(engagements.filter(isnotnull("fin_asesoria")), companies)
        .groupBy("id_profesional", year("fin_asesoria").alias("end_year"))
        .agg(
            *[
                total("honorario", where=condition).alias(name)
                for name, condition in sector_filters.items()
            ]
        )
    )
    row_level = (
        when(grouping("end_year") == 1, "total")
        .when(grouping("cod_profesion") == 1, "year")
        .otherwise("detail")
    )
    return (
        yearly_fees.join(
            staff.select("id_profesional", "cod_profesion"), "id_profesional"
        )
        .rollup("end_year", "cod_profesion")
        .agg(
            row_level.alias("row_level"),
            *[total(name).alias(name) for name in sector_filters],
            count_distinct("id_profesional").alias("professionals"),
        )
        .select(
            "row_level", "end_year", "cod_profesion", *sector_filters, "professionals"
        )
    )


def sector_fee_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fees from banking, retail and all other sectors by year and profession."""
    inputs = Inputs(spark, data_dir)
    return roll_up_sector_fees(inputs.engagements, inputs.staff, inputs.companies)


def count_sector_overlap(
    engagements: DataFrame, companies: DataFrame, codes: CodeLookups
) -> DataFrame:
    """For each pair of sectors in the lookup, count professionals who advise both or only one.

    Professionals are first counted per combination of sectors, and each combination is then
    exploded into pairs. Pairing a sector with itself gives its total adviser count.
    """
    sectors = codes.lookup("sector", "cod_sector")
    combination_counts = (
        with_sector(engagements, companies.join(sectors, "cod_sector", "left_semi"))
        .select("id_profesional", "cod_sector")
        .distinct()
        .groupBy("id_profesional")
        .agg(sort_array(collect_list("cod_sector")).alias("advised"))
        .groupBy("advised")
        .agg(count("*").alias("professionals"))
    )
    all_sectors = codes.lines("sector", "code", "name").agg(
        collect_list("code").alias("advised")
    )
    # A zero-count row covering all sectors keeps pairs with no shared advisers in the result.
    zero_count_row = all_sectors.withColumn("professionals", lit(0))
    sector_a = col("sector_a")
    sector_b = col("sector_b")

    def count_exclusive(sector: Column) -> Column:
        adviser_count = F.max(when(sector_a == sector_b, col("in_both"))).over(
            Window.partitionBy(sector)
        )
        return adviser_count - col("in_both")

    return (
        combination_counts.unionByName(zero_count_row)
        .withColumn("sector_a", explode("advised"))
        .withColumn(
            "sector_b", explode(F.filter("advised", lambda sector: sector >= sector_a))
        )
        .groupBy(sector_a, sector_b)
        .agg(total("professionals").alias("in_both"))
        .withColumns(
            {"only_a": count_exclusive(sector_a), "only_b": count_exclusive(sector_b)}
        )
        .filter(sector_a < sector_b)
    )


def sector_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shared and exclusive advisers for each pair of sectors."""
    inputs = Inputs(spark, data_dir)
    return count_sector_overlap(inputs.engagements, inputs.companies, inputs.codes)

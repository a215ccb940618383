"""Client company reports: tiers, peak workload, top earners and fee outliers."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    desc,
    explode,
    first,
    floor,
    get,
    grouping,
    isnotnull,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    when,
)

from cuadre.defaults import RUN_DATE
from cuadre.functions.columns import fill_null
from cuadre.functions.dates import Period
from cuadre.functions.money import percent_of, precise_divide, total, whole
from cuadre.operators.intervals import count_active_intervals
from cuadre.operators.skew import join_dimension
from cuadre.parameters import require
from cuadre.sources.definitions import (
    GROUPED_RUT,
    WHOLE_YEARS,
    SharedFunction,
    View,
    build_year_predicate,
)
from cuadre.sources.inputs import Inputs
from cuadre.sources.staging import stage
from cuadre.sources.warehouse import Warehouse

# Client tiers from lowest to highest, and the promotion offered to each tier.
TIERS = ("CLIENTE POCO CONCURRIDO", "CLIENTE", "CLIENTE PREMIUM")
PROMOTIONS = ("CAPTAR CLIENTE", "1 ASESORIA 20% DE DESCUENTO", "1 ASESORIA GRATIS")
# Minimum engagements per month for the middle and highest tiers.
REGULAR_FROM, PREMIUM_FROM = 3, 6

# Deduplication key: company records that match on all of these columns count as one client.
CLIENT_IDENTITY_COLUMNS = (
    "rut_empresa",
    "dv_empresa",
    "nombre_empresa",
    "iva_declarado",
    "fecha_iniciacion_actividades",
)


def jobs_per_month(yearly_jobs: Column) -> Column:
    """Convert a yearly engagement count to a rounded monthly average."""
    return call_function("div", yearly_jobs + 6, lit(12))


def _tier_rank(yearly_jobs: Column) -> Column:
    """Return the index into ``TIERS``, or -1 if there are no engagements."""
    monthly_jobs = jobs_per_month(yearly_jobs)
    return (
        when(monthly_jobs >= PREMIUM_FROM, 2)
        .when(monthly_jobs >= REGULAR_FROM, 1)
        .when(yearly_jobs > 0, 0)
        .otherwise(-1)
    )


def _label_for_rank(labels: tuple[str, ...], rank: Column) -> Column:
    return get(lit(list(labels)), rank)


def client_tier(yearly_jobs: Column) -> Column:
    return _label_for_rank(TIERS, _tier_rank(yearly_jobs))


def client_promotion(yearly_jobs: Column) -> Column:
    return _label_for_rank(PROMOTIONS, _tier_rank(yearly_jobs))


def tax_refund(tax: Column, yearly_jobs: Column) -> Column:
    """Compute the refund as 1% of the declared tax times the engagements per month."""
    # decimal(14,0) keeps the result within Spark's maximum precision of 38, avoiding loss of scale.
    return whole(percent_of(tax, jobs_per_month(yearly_jobs).cast("decimal(14,0)")))


# Clients with engagements that ended in the year before the query date.
CLIENT_TIERS = View(
    "advised_company_tiers",
    match=f"""
        SELECT {", ".join(CLIENT_IDENTITY_COLUMNS)}, jobs
        FROM (
            SELECT cod_empresa, count(*) AS jobs
            FROM {{engagements}}
            WHERE {build_year_predicate("fin_asesoria", years_back=1)}
            GROUP BY cod_empresa
        )
        JOIN {{companies}} USING (cod_empresa)
    """,
    sql="""
        SELECT
            {grouped_rut}(rut_empresa, dv_empresa) AS rut,
            upper(nombre_empresa) AS name,
            bigint(round(iva_declarado)) AS tax,
            {whole_years}(fecha_iniciacion_actividades, {today}) AS age_years,
            {jobs_per_month}(jobs) AS monthly_jobs,
            {tax_refund}(iva_declarado, jobs) AS tax_refund,
            {client_tier}(jobs) AS tier,
            {client_promotion}(jobs) AS promotion
        FROM (SELECT * EXCEPT (jobs), sum(jobs) AS jobs FROM {matched} GROUP BY ALL)
    """,
    functions=(
        GROUPED_RUT,
        WHOLE_YEARS,
        SharedFunction(jobs_per_month, "yearly_jobs bigint"),
        SharedFunction(tax_refund, "tax decimal(18,2), yearly_jobs bigint"),
        SharedFunction(client_tier, "yearly_jobs bigint"),
        SharedFunction(client_promotion, "yearly_jobs bigint"),
    ),
)


def advised_company_tiers(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish a view of each client's tier, tax refund and promotion for last year."""
    views = Warehouse(spark, output_dir).views
    views.publish(CLIENT_TIERS, Inputs(spark, data_dir))
    return views.read(CLIENT_TIERS.name, run_date).orderBy(
        "name", "rut", "tax", "age_years"
    )


def build_tier_history(
    companies: DataFrame, engagements: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Return each company's tier and prior-year tier for every year in the range."""
    require(first_year <= last_year, f"first_year must not be after {last_year}")
    years = [Period.year(year) for year in range(first_year - 1, last_year + 1)]
    yearly_counts = (
        engagements.filter(
            Period(years[0].start, years[-1].end).contains("fin_asesoria")
        )
        .groupBy("cod_empresa")
        .agg(
            array(*[count_if(year.contains("fin_asesoria")) for year in years]).alias(
                "jobs"
            )
        )
    )
    previous_year_index = col("tier_year") - first_year
    jobs = fill_null(get("jobs", previous_year_index + 1), 0)
    rank = _tier_rank(jobs)
    previous_rank = _tier_rank(get("jobs", previous_year_index))
    movement = (
        when(rank > previous_rank, "up")
        .when(rank < previous_rank, "down")
        .otherwise("same")
    )
    return (
        companies.join(yearly_counts, "cod_empresa", "left")
        .withColumn("tier_year", explode(sequence(lit(first_year), lit(last_year))))
        .select(
            "cod_empresa",
            "tier_year",
            jobs.alias("jobs"),
            _label_for_rank(TIERS, rank).alias("tier"),
            _label_for_rank(TIERS, previous_rank).alias("previous_tier"),
            movement.alias("movement"),
        )
    )


def company_tier_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = 2023,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Report year-over-year tier upgrades, downgrades and churn by company."""
    inputs = Inputs(spark, data_dir)
    return build_tier_history(
        inputs.companies, inputs.engagements, first_year, run_date.year
    )


def measure_peak_load(engagements: DataFrame, run_date: date) -> DataFrame:
    """Compute each company's peak concurrency, earliest peak date and number of active days.

    Engagements with no end date are treated as ending on ``run_date``.
    """
    active_counts = count_active_intervals(
        engagements,
        ["cod_empresa"],
        col("inicio_asesoria"),
        fill_null("fin_asesoria", run_date),
    )
    active_jobs = col("running")
    return active_counts.groupBy("cod_empresa").agg(
        F.max(active_jobs).alias("peak_jobs"),
        min_by("day", struct(-active_jobs, "day")).alias("peak_day"),
        total("days", where=active_jobs > 0).alias("days_engaged"),
    )


def company_peak_load(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Report the maximum number of concurrent engagements per company."""
    return measure_peak_load(Inputs(spark, data_dir).engagements, run_date)


def rank_professionals(
    engagements: DataFrame, period: Period, places: int
) -> DataFrame:
    """Return each company's top ``places`` professionals by fees, breaking ties by lowest ID.

    The company total is ranked first in the same window as its professionals. This needs only one
    scan and lets Spark limit each task to the top rows per company before the shuffle.
    """
    company_window = Window.partitionBy("cod_empresa")
    rank_window = company_window.orderBy(
        desc("is_total"), desc("fees"), "id_profesional"
    )
    group_keys = ["cod_empresa", "id_profesional"]
    return (
        engagements.filter(period.contains("fin_asesoria"))
        .groupingSets([group_keys, ["cod_empresa"]], *group_keys)
        .agg(
            grouping("id_profesional").alias("is_total"),
            count("*").alias("jobs"),
            total("honorario").alias("fees"),
        )
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= places + 1)
        .withColumn("company_fees", first("fees").over(rank_window))
        .withColumn("place", col("rank") - 1)
        .filter(col("place") > 0)
        .select(
            "cod_empresa", "place", "id_profesional", "jobs", "fees", "company_fees"
        )
    )


def top_professionals_by_company(
    spark: SparkSession, data_dir: str, *, places: int = 3, run_date: date = RUN_DATE
) -> DataFrame:
    """Rank last year's top-earning professionals at each company."""
    engagements = Inputs(spark, data_dir).engagements
    return rank_professionals(engagements, Period.year(run_date.year - 1), places)


def flag_high_fees(engagements: DataFrame, times_mean: int) -> DataFrame:
    """Return engagements whose fee exceeds ``times_mean`` times their company's unrounded mean.

    The means are staged so that the join strategy, and therefore whether the engagements are
    shuffled, is based on their actual size.
    """
    priced_engagements = engagements.filter(isnotnull("honorario"))
    total_fees = F.sum("honorario")
    job_count = count("*")
    # Fees are integers, so flooring the threshold does not change the comparison.
    company_means = priced_engagements.groupBy("cod_empresa").agg(
        whole(precise_divide(total_fees, job_count)).alias("company_mean"),
        floor(precise_divide(total_fees * times_mean, job_count))
        .cast("bigint")
        .alias("usual_up_to"),
    )
    return (
        join_dimension(priced_engagements, stage(company_means), "cod_empresa")
        .filter(col("honorario") > col("usual_up_to"))
        .select(
            "id_profesional",
            "cod_empresa",
            "inicio_asesoria",
            "honorario",
            "company_mean",
        )
    )


def fees_above_company_mean(
    spark: SparkSession, data_dir: str, *, times_mean: int = 2
) -> DataFrame:
    """Flag engagements whose fee exceeds a multiple of their company's mean fee."""
    return flag_high_fees(Inputs(spark, data_dir).engagements, times_mean)

"""Reports on the supervisor hierarchy, which may be very deep and may contain cycles."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit, when

from cuadre.defaults import RUN_DATE
from cuadre.functions.columns import fill_null
from cuadre.functions.dates import Period
from cuadre.operators.chains import resolve_chains, sum_upstream
from cuadre.reports.consulting.engagements import fees_by_professional
from cuadre.sources.inputs import Inputs
from cuadre.sources.staging import stage


def trace_supervisors(staff: DataFrame) -> DataFrame:
    """Return each worker's hierarchy root and depth. Both are null if the chain reaches a cycle."""
    edges = staff.select(col("numrut").alias("node"), col("numrut_sup").alias("link"))
    return resolve_chains(edges).select(
        col("node").alias("numrut"),
        col("ending").alias("chain_status"),
        when(isnotnull("steps"), col("last")).alias("top_numrut"),
        col("steps").cast("int").alias("depth"),
    )


def supervisor_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each worker's supervisor chain to detect broken links and cycles."""
    return trace_supervisors(Inputs(spark, data_dir).staff)


def compute_team_totals(
    staff: DataFrame, engagements: DataFrame, period: Period
) -> DataFrame:
    """Aggregate each supervisor's direct and indirect reports, excluding the supervisor."""
    workers = stage(
        staff.join(
            fees_by_professional(engagements, period), "id_profesional", "left"
        ).select(
            col("numrut").alias("node"),
            col("numrut_sup").alias("link"),
            lit(1).alias("size"),
            col("sueldo").alias("salary"),
            fill_null("fees", 0).alias("fees"),
        )
    )
    direct_reports = (
        workers.filter(col("link") != col("node"))
        .groupBy(col("link").alias("node"))
        .agg(count("*").alias("direct_reports"))
    )
    measures = ["size", "salary", "fees"]
    return (
        sum_upstream(workers, measures)
        .alias("team")
        .join(workers.alias("own"), "node")
        .join(direct_reports, "node")
        .select(
            col("node").alias("numrut"),
            "direct_reports",
            *[
                (col(f"team.{m}") - col(f"own.{m}")).alias(f"team_{m}")
                for m in measures
            ],
        )
    )


def team_payroll(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Report the headcount, total salary and last year's fees of each supervisor's whole team."""
    inputs = Inputs(spark, data_dir)
    return compute_team_totals(
        inputs.staff, inputs.engagements, Period.year(run_date.year - 1)
    )

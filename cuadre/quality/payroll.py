"""Data quality checks for workers that a payroll report would drop or duplicate."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, shiftright, size

from cuadre.defaults import RUN_DATE
from cuadre.functions.dates import is_open_after, whole_years
from cuadre.operators.bands import with_bands
from cuadre.operators.intervals import count_active_intervals
from cuadre.operators.rows import union_all
from cuadre.sources.code_lists import CodeLookups
from cuadre.sources.inputs import Inputs


def find_band_mismatches(
    staff: DataFrame, codes: CodeLookups, run_date: date
) -> DataFrame:
    """Return workers whose salary or tenure does not match exactly one band."""
    band_inputs = {
        "rango_sueldo": col("sueldo"),
        "bono_antiguedad": whole_years("fecing", run_date),
    }

    def count_band_matches(band_list: str) -> DataFrame:
        values = staff.withColumn("tested_value", band_inputs[band_list].cast("bigint"))
        return with_bands(values, codes.bands(band_list), "tested_value").select(
            lit(band_list).alias("band_list"),
            "numrut",
            "tested_value",
            size("bands").cast("bigint").alias("bands_matched"),
        )

    return union_all(map(count_band_matches, band_inputs)).filter(
        col("bands_matched") != 1
    )


def check_band_coverage(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Find the workers who fall in a gap or an overlap of the salary or tenure bands."""
    inputs = Inputs(spark, data_dir)
    return find_band_mismatches(inputs.staff, inputs.codes, run_date)


def find_invalid_histories(
    staff: DataFrame, history: DataFrame, run_date: date
) -> DataFrame:
    """Return workers without exactly one current status or with reversed or overlapping periods."""
    history = history.withColumnRenamed("numrut_t", "numrut")
    start = col("fecini_estcivil")
    end = col("fecter_estcivil")
    counts = history.groupBy("numrut").agg(
        count_if(is_open_after(end, run_date)).alias("current_rows"),
        count_if(end < start).alias("reversed_rows"),
    )
    # Count each overlapping pair on the start date of its later period: a new period overlaps
    # those already active and those that start on the same day.
    started_count = col("started")
    active_count = col("running")
    new_pairs = started_count * (active_count - started_count) + shiftright(
        started_count * (started_count - 1), 1
    )
    overlaps = (
        count_active_intervals(history, ["numrut"], start, end)
        .groupBy("numrut")
        .agg(F.sum(new_pairs).alias("overlapping_pairs"))
    )
    return (
        staff.select("numrut")
        .join(counts, "numrut", "left")
        .join(overlaps, "numrut", "left")
        .fillna(0)
        .filter("current_rows != 1 OR reversed_rows > 0 OR overlapping_pairs > 0")
    )


def check_status_history(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Find workers with an inconsistent marital status history."""
    inputs = Inputs(spark, data_dir)
    return find_invalid_histories(inputs.staff, inputs.marital_history, run_date)

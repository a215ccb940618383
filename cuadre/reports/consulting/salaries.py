"""Salary raises based on each professional's monthly fees."""

from collections.abc import Sequence
from datetime import date
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, array_compact, col, size, when

from cuadre.defaults import RUN_DATE
from cuadre.functions.dates import Period
from cuadre.functions.money import raised_by
from cuadre.reports.consulting.engagements import fees_by_professional
from cuadre.sources.inputs import Inputs
from cuadre.sources.staging import stage
from cuadre.sources.tables import StoredTable
from cuadre.sources.versions import TableVersion
from cuadre.sources.warehouse import Warehouse

# Monthly fee threshold, and the raise percentages for fees below it and at or above it.
HIGH_FEES = 1_000_000
LOW_RAISE = 10
HIGH_RAISE = 15

STAFF = "staff"


def review_month(run_date: date) -> Period:
    """Return the month whose fees determine the annual raise: March of last year."""
    return Period.month(run_date.year - 1, 3)


def raise_label(month: Period) -> str:
    """Return the label that marks a month's raises as applied in the staff table's history."""
    return f"raise-{month.start:%Y-%m}"


def snapshot_salaries(
    staff: DataFrame, engagements: DataFrame, month: Period
) -> DataFrame:
    """Return the salaries of professionals with positive total fees for ``month``."""
    return (
        fees_by_professional(engagements, month)
        .filter(col("fees") > 0)
        .join(staff, "id_profesional")
        .select(
            col("fees").alias("march_fees"),
            "id_profesional",
            "numrut",
            col("sueldo").cast("bigint").alias("salary"),
        )
    )


def fee_salary_snapshot(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Report each professional's fees for March of last year alongside their salary."""
    inputs = Inputs(spark, data_dir)
    snapshot = snapshot_salaries(
        inputs.staff, inputs.engagements, review_month(run_date)
    )
    return snapshot.orderBy("id_profesional")


def compute_earned_raises(
    engagements: DataFrame, months: Sequence[Period]
) -> DataFrame:
    """Compute raise percentages per professional, with one column per month named by its label.

    A month with no non-null fees earns no raise and is null.
    """

    def compute_raise_percent(month: Period) -> Column:
        fees = F.sum(when(month.contains("fin_asesoria"), col("honorario")))
        percent = when(fees < HIGH_FEES, LOW_RAISE).when(fees >= HIGH_FEES, HIGH_RAISE)
        return percent.alias(raise_label(month))

    date_range = Period(
        min(month.start for month in months), max(month.end for month in months)
    )
    return (
        engagements.filter(date_range.contains("fin_asesoria"))
        .groupBy("id_profesional")
        .agg(*map(compute_raise_percent, months))
    )


def _month_labels(raises: DataFrame) -> list[str]:
    return sorted(set(raises.columns) - {"id_profesional"})


def _raise_percentages(raises: DataFrame) -> Column:
    """Return an array of a professional's non-null raise percentages in chronological order."""
    return array_compact(array(*_month_labels(raises)))


def apply_raises(staff: DataFrame, raises: DataFrame) -> DataFrame:
    """Return all staff with their raises compounded, rounding the salary after each raise."""
    adjusted_salary = aggregate(
        _raise_percentages(raises), col("sueldo").cast("bigint"), raised_by
    )
    return (
        staff.join(raises, "id_profesional", "left")
        .withColumn("sueldo", adjusted_salary)
        .select(*staff.columns)
    )


def adjust_salaries(
    table: StoredTable, staff: DataFrame, engagements: DataFrame, raises: DataFrame
) -> DataFrame:
    """Apply the pending months in ``raises`` to ``table`` and return its updated contents.

    ``staff`` only seeds the table's first version, so it may be read from the table itself. The
    month labels are committed in the same write as the raises, which makes retries idempotent.
    Raises are order-dependent, so a late-arriving month is applied to the last version before any
    later month, and the later raises are recomputed from ``engagements`` and replayed.
    """
    if not table.exists():
        table.publish(staff.withColumn("sueldo", col("sueldo").cast("bigint")))
    history = table.versions.history()
    pending_labels = sorted(set(_month_labels(raises)) - _labels(history))
    if not pending_labels:
        return table.read()
    prior_versions = _versions_before_month(history, pending_labels[0])
    labels_to_apply = sorted(
        _labels(history).union(pending_labels) - _labels(prior_versions)
    )
    if not set(labels_to_apply) <= set(raises.columns):
        raises = compute_earned_raises(
            engagements, [_parse_month_label(label) for label in labels_to_apply]
        )
    base_staff = table.read_versions(prior_versions[-1:])
    return table.publish(
        apply_raises(base_staff, raises.select("id_profesional", *labels_to_apply)),
        changes=labels_to_apply,
    )


def get_staff_before_raise(
    table: StoredTable, staff: DataFrame, month: Period
) -> DataFrame:
    """Return the staff snapshot from just before the month's raise was first applied.

    If the raise is still pending, return the current staff.
    """
    history = table.versions.history()
    label = raise_label(month)
    prior_versions = list(
        takewhile(lambda version: label not in version.changes, history)
    )
    return table.read_versions(prior_versions[-1:]) if prior_versions else staff


def get_staff_after_raise(
    table: StoredTable, staff: DataFrame, engagements: DataFrame, month: Period
) -> DataFrame:
    """Return the ``get_staff_before_raise`` snapshot with only this month's raise applied.

    Other raises applied in the same or later versions are excluded.
    """
    label = raise_label(month)
    raise_version = next(
        version for version in table.versions.history() if label in version.changes
    )
    if raise_version.changes == [label]:
        return table.read_versions([raise_version])
    return apply_raises(
        get_staff_before_raise(table, staff, month),
        compute_earned_raises(engagements, [month]),
    )


def _labels(versions: Sequence[TableVersion]) -> set[str]:
    return {label for version in versions for label in version.changes}


def _parse_month_label(label: str) -> Period:
    _, year, month = label.split("-")
    return Period.month(int(year), int(month))


def _versions_before_month(
    history: Sequence[TableVersion], label: str
) -> list[TableVersion]:
    """Return the versions before the first one that applied this month or a later one."""
    return list(
        takewhile(lambda version: max(version.changes, default="") < label, history)
    )


def salary_adjustment(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Idempotently raise the stored salaries based on the fees for March of last year."""
    inputs = Inputs(spark, data_dir)
    raises = compute_earned_raises(inputs.engagements, [review_month(run_date)])
    table = Warehouse(spark, output_dir).table(STAFF)
    adjusted_staff = adjust_salaries(table, inputs.staff, inputs.engagements, raises)
    return adjusted_staff.select("id_profesional", "numrut", "sueldo")


def compound_salary_adjustments(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply last year's twelve monthly raises in order and compare salaries before and after."""
    inputs = Inputs(spark, data_dir)
    months = [Period.month(run_date.year - 1, month) for month in range(1, 13)]
    raises = stage(compute_earned_raises(inputs.engagements, months))
    table = Warehouse(spark, output_dir).table(STAFF)
    adjusted_staff = adjust_salaries(table, inputs.staff, inputs.engagements, raises)
    prior_versions = _versions_before_month(
        table.versions.history(), raise_label(months[0])
    )
    return (
        table.read_versions(prior_versions[-1:])
        .join(adjusted_staff.select("numrut", col("sueldo").alias("raised")), "numrut")
        .join(raises, "id_profesional", "left")
        .select(
            "id_profesional",
            col("sueldo").cast("bigint").alias("salary_before"),
            size(_raise_percentages(raises)).alias("raises"),
            col("raised").alias("salary_after"),
        )
    )

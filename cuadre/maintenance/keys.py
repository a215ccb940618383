"""Jobs that give tables a unique key, by surrogate key assignment or deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from cuadre.operators.numbering import add_sequence_column
from cuadre.operators.rows import select_max_per_key
from cuadre.sources.inputs import Inputs
from cuadre.sources.warehouse import Warehouse

LOANS = "loans"

# Covers every column, so only exact duplicates tie and key assignment is deterministic.
ENGAGEMENT_ORDER = (
    "inicio_asesoria",
    "id_profesional",
    "cod_empresa",
    "fin_asesoria",
    "honorario",
)

# A loan's most up-to-date record is the one that sorts highest on these columns.
LOAN_DEDUP_ORDER = (
    "fecha_entrega",
    "fecha_termino",
    "fecha_inicio",
    "libroid",
    "ejemplarid",
    "empleadoid",
    "alumnoid",
)


def assign_sequence(
    spark: SparkSession,
    data_dir: str,
    *,
    start: int = 5,
    step: int = 5,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the engagements with a gapless surrogate key, assigned oldest first."""
    order = [asc_nulls_last(name) for name in ENGAGEMENT_ORDER]
    engagements = Inputs(spark, data_dir).engagements
    keyed = add_sequence_column(
        engagements, "engagement_id", order, start=start, step=step
    )
    return Warehouse(spark, output_dir).table("numbered_engagements").publish(keyed)


def deduplicate_loans(loans: DataFrame) -> DataFrame:
    """Keep one whole record per loan, with the loan's original record count in ``source_rows``."""
    return select_max_per_key(
        loans, ["prestamoid"], LOAN_DEDUP_ORDER, count_as="source_rows"
    )


def dedupe_loans(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish the deduplicated loans, so that the loan id is a unique key."""
    deduplicated = deduplicate_loans(Inputs(spark, data_dir).loans)
    return Warehouse(spark, output_dir).table(LOANS).publish(deduplicated)

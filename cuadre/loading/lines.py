"""Parse manually entered engagement lines and store valid and rejected lines separately."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, count, count_if, isnotnull, isnull

from cuadre.execution import run_concurrently
from cuadre.functions.columns import all_not_null
from cuadre.functions.money import total
from cuadre.functions.parsing import parse_day_first, parse_pesos
from cuadre.operators.constraints import REASON, Check, apply_constraints
from cuadre.sources.schemas import INPUT_SCHEMAS
from cuadre.sources.staging import stage
from cuadre.sources.warehouse import Warehouse

LINE_KEY = ("id_profesional", "cod_empresa", "start_date")
# The latest line for a key is the one that sorts last by these columns.
LINE_RECENCY_ORDER = ("recibido", "linea")

_RAW_TEXT_COLUMNS = ("honorario", "inicio_asesoria", "fin_asesoria")
_PARSED_COLUMNS = "fee bigint, start_date date, end_date date"
ACCEPTED_COLUMNS = f"""
    linea bigint, lote int, recibido timestamp_ntz, id_profesional bigint, cod_empresa bigint,
    {_PARSED_COLUMNS}
"""
REJECTED_COLUMNS = (
    f"{INPUT_SCHEMAS['asesoria_carga']}, {_PARSED_COLUMNS}, {REASON} string"
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``fee``, ``start_date`` and ``end_date``, each null if its text cannot be parsed."""
    return lines.withColumns(
        {
            "fee": parse_pesos("honorario"),
            "start_date": parse_day_first("inicio_asesoria"),
            "end_date": parse_day_first("fin_asesoria"),
        }
    )


def build_completeness_check() -> Check:
    """Build a check that both ids, the parsed fee and both parsed dates are not null."""
    return Check("missing", all_not_null(*LINE_KEY, "fee", "end_date"))


def select_valid_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that passed validation, without their raw text columns."""
    return validated_df.filter(isnull(REASON)).drop(REASON, *_RAW_TEXT_COLUMNS)


def refused(validated_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text, parsed values and rejection reason."""
    return validated_df.filter(isnotnull(REASON))


def to_engagements(typed_lines: DataFrame) -> DataFrame:
    """Map typed lines to the engagements table schema."""
    return typed_lines.select(
        "id_profesional",
        "cod_empresa",
        col("fee").alias("honorario"),
        col("start_date").alias("inicio_asesoria"),
        col("end_date").alias("fin_asesoria"),
    )


def get_pending_batches(
    lines: DataFrame, is_loaded: Callable[[str], bool]
) -> dict[str, DataFrame]:
    """Parse and validate the batches not yet loaded; return them in order, keyed by batch id."""
    batch_ids = {n: f"delivery-{n}" for n in lines.agg(collect_set("lote")).first()[0]}
    pending_numbers = sorted(
        n for n, batch_id in batch_ids.items() if not is_loaded(batch_id)
    )
    pending_lines = parse_lines(lines.filter(col("lote").isin(pending_numbers)))
    # Parse and partition the lines in a single pass, regardless of the number of batches.
    validated_df = stage(
        apply_constraints(pending_lines, [build_completeness_check()]),
        partition_by="lote",
    )
    return {
        batch_ids[n]: validated_df.filter(col("lote") == n) for n in pending_numbers
    }


class LineStore:
    """A table of typed lines and its quarantine table, with exactly-once batch appends."""

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self.typed = warehouse.table(name, ACCEPTED_COLUMNS)
        self.quarantine = warehouse.table(f"{name}_quarantine", REJECTED_COLUMNS)

    def append(self, validated_df: DataFrame, batch_id: str) -> None:
        """Append a batch to both tables. Retrying after a failure completes any missing write."""
        run_concurrently(
            validated_df.sparkSession,
            [
                partial(
                    self.typed.append, select_valid_lines(validated_df), change=batch_id
                ),
                partial(self.quarantine.append, refused(validated_df), change=batch_id),
            ],
        )

    def totals(self, group_by: Column) -> DataFrame:
        return compute_line_totals(self.typed.read(), self.quarantine.read(), group_by)


def compute_line_totals(
    accepted_df: DataFrame, quarantined_df: DataFrame, group_by: Column
) -> DataFrame:
    """Count accepted and quarantined lines and sum the accepted fees for each group."""
    lines = accepted_df.unionByName(quarantined_df, allowMissingColumns=True)
    is_accepted = isnull(REASON)
    return lines.groupBy(group_by).agg(
        count_if(is_accepted).alias("accepted"),
        count(REASON).alias("quarantined"),
        total("fee", where=is_accepted).alias("accepted_fees"),
    )

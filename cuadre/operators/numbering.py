"""Gapless row numbering without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    split,
)

from cuadre.functions.columns import ColumnOrName
from cuadre.operators.layout import range_partition_and_sort
from cuadre.parameters import require
from cuadre.sources.staging import checkpoint_rows

# monotonically_increasing_id() puts the row index in the low 33 bits and the partition ID above.
_POSITION_BITS = 33


def add_sequence_column(
    df: DataFrame,
    name: str,
    order: Sequence[ColumnOrName],
    *,
    start: int = 1,
    step: int = 1
) -> DataFrame:
    """Prepend a column ``name`` that numbers the rows ``start``, ``start + step``, ... by ``order``.

    Rows are sorted globally, or keep their partitioning if ``order`` is empty. They are then
    checkpointed, because recomputation could place them differently. Each partition is offset by
    the row counts of the preceding partitions; only these counts are collected to the driver. Tied
    rows get consecutive numbers, and the result stays sorted.
    """
    require(step != 0, "step must not be 0")
    ordered_df = range_partition_and_sort(df, order) if order else df
    checkpointed_df = checkpoint_rows(
        ordered_df.withColumn(name, monotonically_increasing_id())
    )
    partition_id = shiftright(name, _POSITION_BITS).cast("int")
    row_index = col(name).bitwiseAND((1 << _POSITION_BITS) - 1)

    row_counts = dict(checkpointed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=0,
    )
    # Spark constant-folds one string literal into an array; a list would go to the JVM item by item.
    offsets_array = split(lit(",".join(map(str, offsets))), ",").cast("array<bigint>")

    sequence_value = start + step * (get(offsets_array, partition_id) + row_index)
    return checkpointed_df.select(
        sequence_value.alias(name), *[c for c in df.columns if c != name]
    )

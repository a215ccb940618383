"""Multi-column clustering along a Z-order curve.

Interleaving the bits of the raw values would favour the column with the widest range. Each value
is therefore replaced by its quantile rank, which also supports dates and strings, and gives dense
ranges a finer resolution than sparse ones.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    get,
    lit,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    substring,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from cuadre.operators.layout import range_partition_and_sort
from cuadre.parameters import require

RANK_BITS = 10
# Approximate sample size for quantile estimation. Affects only the layout, not the data.
SAMPLE_ROWS = 20 << RANK_BITS
# Strings are ranked by a prefix of this length to bound the size of the quantile boundaries.
_TEXT_PREFIX_LENGTH = 32
_Z_VALUE = "_curve"


def z_order_by(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition and sort ``df`` by the Z-order of ``columns``. Nulls rank lowest."""
    require(
        1 <= len(columns) * RANK_BITS < 64, f"give from 1 to {63 // RANK_BITS} columns"
    )
    rank_cols = [f"_rank_{i}" for i in range(len(columns))]
    boundaries = dict(zip(rank_cols, _compute_rank_boundaries(df, columns)))

    # Binary search for each rank, one bit per step. One projection per step keeps it all in codegen.
    ranked_df = df.withColumns(dict.fromkeys(rank_cols, lit(0)))
    for bit in reversed(range(RANK_BITS)):
        rank_updates = {}
        for column, rank_col in zip(columns, rank_cols):
            candidate_rank = col(rank_col) + (1 << bit)
            meets_boundary = col(column) >= get(boundaries[rank_col], candidate_rank)
            rank_updates[rank_col] = when(meets_boundary, candidate_rank).otherwise(
                col(rank_col)
            )
        ranked_df = ranked_df.withColumns(rank_updates)
    z_value_df = ranked_df.withColumn(_Z_VALUE, interleave_bits(rank_cols)).drop(
        *rank_cols
    )
    return range_partition_and_sort(z_value_df, [_Z_VALUE]).drop(_Z_VALUE)


def interleave_bits(rank_cols: Sequence[str]) -> Column:
    """Interleave the bits of ``rank_cols`` into a Z-value, the first column most significant."""
    num_dims = len(rank_cols)
    padding = "0" * (num_dims - 1)
    padded_ranks = [int(padding.join(f"{rank:b}"), 2) for rank in range(1 << RANK_BITS)]
    lookup = from_json(lit(str(padded_ranks)), "array<bigint>")
    shifted = [
        shiftleft(lookup[col(name)], num_dims - 1 - i)
        for i, name in enumerate(rank_cols)
    ]
    return reduce(lambda acc, x: acc.bitwiseOR(x), shifted)


def _compute_rank_boundaries(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Return one constant array per column, holding the lower bound of each rank."""

    def collect_sorted_values(name: str) -> Column:
        is_string = dict(df.dtypes)[name] == "string"
        value = substring(name, 1, _TEXT_PREFIX_LENGTH) if is_string else col(name)
        return sort_array(collect_list(value)).alias(name)

    def select_quantiles(name: str) -> Column:
        ranks = sequence(lit(0), lit((1 << RANK_BITS) - 1))
        indices = transform(
            ranks, lambda rank: shiftright(rank * size(name), RANK_BITS)
        )
        quantiles = transform(indices, lambda index: get(name, index))
        return to_json(quantiles.cast("array<string>"))

    sample_df = df.sample(fraction=SAMPLE_ROWS / max(df.count(), SAMPLE_ROWS), seed=0)
    quantile_row = (
        sample_df.agg(*map(collect_sorted_values, columns))
        .select(*map(select_quantiles, columns))
        .first()
    )
    return [
        from_json(lit(values), "array<string>").cast(
            ArrayType(df.schema[name].dataType)
        )
        for name, values in zip(columns, quantile_row)
    ]

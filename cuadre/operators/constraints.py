"""Table constraints for storage formats that do not enforce them.

``apply_constraints`` labels each row with its first violation, so a load can quarantine it.
``find_duplicate_or_null_keys`` and ``find_orphan_keys`` audit a table that is already stored.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from cuadre.functions.columns import all_not_null, any_of
from cuadre.operators.skew import KeySet, hot_keys
from cuadre.operators.slices import apply_in_slices
from cuadre.sources.sizing import fits_broadcast

REASON = "reason"

_FOUND = "_found"


class Constraint(Protocol):
    def apply(self, df: DataFrame, source_df: DataFrame) -> DataFrame:
        """Set ``reason`` on rows that violate this constraint and are not already rejected.

        ``source_df`` holds the same rows before validation and is cheaper to sample for hot keys.
        """


@dataclass(frozen=True, eq=False)
class Check:
    """Reject rows where ``holds`` is false. As in a SQL CHECK constraint, a null result passes."""

    name: str
    holds: Column

    def apply(self, df: DataFrame, source_df: DataFrame) -> DataFrame:
        return _mark_rejected(df, ~self.holds, self.name)


@dataclass(frozen=True, eq=False)
class ForeignKey:
    """The key must contain a null or exist in ``parents``, whose columns match it by position."""

    name: str
    key: str | Sequence[str]
    parents: DataFrame

    def apply(self, df: DataFrame, source_df: DataFrame) -> DataFrame:
        keys = [self.key] if isinstance(self.key, str) else list(self.key)
        if fits_broadcast(self.parents):
            parent_keys_df = broadcast(
                _with_found_flag(self.parents.toDF(*keys).distinct())
            )
            return _reject_orphans(
                df.join(parent_keys_df, keys, "left"), keys, self.name
            )
        # Join only aggregated keys to the parent table, then join the rows to just the orphan keys.
        orphan_keys_df = find_orphan_keys(source_df, keys, self.parents).select(keys)
        return KeyNotExists(self.name, orphan_keys_df).apply(df, source_df)


@dataclass(frozen=True, eq=False)
class InCodeList:
    """A foreign key to a code list, whose only column is named after the column to validate."""

    name: str
    codes: DataFrame

    def apply(self, df: DataFrame, source_df: DataFrame) -> DataFrame:
        flagged_df = df.join(_with_found_flag(self.codes), self.codes.columns, "left")
        return _reject_orphans(flagged_df, self.codes.columns, self.name)


@dataclass(frozen=True, eq=False)
class KeyNotExists:
    """The row's key must not exist in ``taken``, a deduplicated table of the key columns."""

    name: str
    taken: DataFrame

    def apply(self, df: DataFrame, source_df: DataFrame) -> DataFrame:
        flagged_df = KeySet(self.taken).mark(df, _FOUND, sample_from=source_df)
        return _mark_rejected(flagged_df, isnotnull(_FOUND), self.name).drop(_FOUND)


@dataclass(frozen=True, eq=False)
class Unique:
    """Accept the first still-valid row per ``key``, ordered by ``prefer``, and reject duplicates.

    Only identical rows may tie on ``prefer``, so that task retries are deterministic.
    """

    name: str
    key: Sequence[str]
    prefer: Sequence[str]

    def apply(self, df: DataFrame, source_df: DataFrame) -> DataFrame:
        # With hot keys, deduplicate within each input partition first. Rejected rows stay salted by
        # partition ID, so only one candidate per partition reaches the key's final task.
        df = df.withColumn("_origin", spark_partition_id())
        if hot_keys(source_df, self.key):
            df = self._keep_first(df, col("_origin"))
        return self._keep_first(df, when(isnotnull(REASON), col("_origin"))).drop(
            "_origin"
        )

    def _keep_first(self, df: DataFrame, salt: Column) -> DataFrame:
        window = Window.partitionBy(*self.key, salt).orderBy(
            isnotnull(REASON), *self.prefer
        )
        return _mark_rejected(df, row_number().over(window) > 1, self.name)


def apply_constraints(df: DataFrame, constraints: Sequence[Constraint]) -> DataFrame:
    """Add ``reason``: the name of the first constraint that a row violates, or null if valid."""
    validated_df = df.withColumn(REASON, lit(None).cast("string"))
    for constraint in constraints:
        validated_df = constraint.apply(validated_df, df)
    return validated_df.select(*df.columns, REASON)


def find_duplicate_or_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that are duplicated or contain a null, with their ``row_count``."""
    row_count = count("*").alias("row_count")
    counts_df = apply_in_slices(
        lambda slice_df: slice_df.groupBy(*keys).agg(row_count), keys, df
    )
    return counts_df.filter((col("row_count") > 1) | ~all_not_null(*keys))


def find_conflicting_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys whose rows differ in any non-key column, treating nulls as equal."""
    has_conflict = any_of(
        (F.min(name) < F.max(name)) | count(name).between(1, count("*") - 1)
        for name in df.drop(*keys).columns
    )
    return (
        df.groupBy(*keys)
        .agg(has_conflict.alias("_differs"))
        .filter("_differs")
        .select(*keys)
    )


def find_orphan_keys(
    child_df: DataFrame, keys: Sequence[str], parent_df: DataFrame
) -> DataFrame:
    """Return the keys in ``child_df`` missing from ``parent_df``, with their ``row_count``.

    The columns of ``parent_df`` match ``keys`` by position. Keys containing a null are ignored.
    """
    counts_df = (
        child_df.filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(count("*").alias("row_count"))
    )
    return counts_df.join(parent_df.toDF(*keys), list(keys), "left_anti")


def _mark_rejected(df: DataFrame, is_violation: Column, reason: str) -> DataFrame:
    return df.withColumn(REASON, coalesce(REASON, when(is_violation, reason)))


def _with_found_flag(keys_df: DataFrame) -> DataFrame:
    return keys_df.withColumn(_FOUND, lit(True))


def _reject_orphans(
    flagged_df: DataFrame, keys: Sequence[str], reason: str
) -> DataFrame:
    return _mark_rejected(
        flagged_df, all_not_null(*keys) & isnull(_FOUND), reason
    ).drop(_FOUND)

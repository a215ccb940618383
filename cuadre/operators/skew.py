"""Hot key detection and salted joins for skewed fact tables.

Most jobs aggregate first, which reduces a hot key to one row. This module is for those that cannot.
"""

from collections import defaultdict
from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from cuadre.sources.sizing import (
    estimated_bytes,
    fits_broadcast,
    looks_small,
    get_shuffle_partitions,
)
from cuadre.sources.staging import stage

# Keys with fewer rows are not worth salting. Sampling only affects the shuffle, never the result.
HOT_KEY_ROWS = 10_000
SAMPLE_FRACTION = 0.005
# A key set is broadcast up to this row count, which takes tens of megabytes.
MAX_BROADCAST_KEYS = 500_000

_SALT = "_salt"
_SAMPLE_CACHE_SIZE = 256

# Maps a salt count to the xxhash64 hashes of the keys that need that many salts.
HotKeys = dict[int, list[int]]

_hot_key_cache: dict[tuple, HotKeys] = {}


def hot_keys(
    rows: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> HotKeys:
    """Find keys that would fill over half a partition, with salt counts that bring them below that.

    There are at most two per partition; ``num_partitions`` defaults to the shuffle partition count.
    Results are cached, so a table is sampled once per join key across joins. Tables small enough to
    broadcast are not sampled.
    """
    if looks_small(rows):
        return {}
    keys_df = rows.select(*keys)
    max_hot_keys = 2 * (num_partitions or get_shuffle_partitions(rows.sparkSession))
    cache_key = (
        keys_df.semanticHash(),
        estimated_bytes(keys_df),
        max_hot_keys,
        HOT_KEY_ROWS,
    )
    result = _hot_key_cache.get(cache_key)
    if result is None:
        if len(_hot_key_cache) >= _SAMPLE_CACHE_SIZE:
            _hot_key_cache.clear()
        result = _hot_key_cache[cache_key] = _sample_hot_keys(keys_df, max_hot_keys)
    return result


def has_hot_key(rows: DataFrame, keys: Sequence[str], num_partitions: int) -> Column:
    """Build a predicate, usable on any table, that matches the hot keys of ``rows``.

    It is never null. With no hot keys it is a literal false, so Spark prunes dependent branches.
    """
    hashes = [
        key_hash
        for group in hot_keys(rows, keys, num_partitions).values()
        for key_hash in group
    ]
    return _key_hash(rows, keys).isin(hashes) if hashes else lit(False)


def join_dimension(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Equi-join ``fact_df`` to a dimension with few rows per key, handling skewed fact keys.

    A dimension within the session's broadcast limit is broadcast to avoid shuffling the fact table.
    Otherwise both sides are shuffled and the hot keys are salted. ``sample_from`` is a cheaper
    table to sample for hot keys, usually the one that ``fact_df`` derives from.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would repeat the unmatched rows of a salted dimension"
        )
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(dimension_df):
        return fact_df.join(broadcast(dimension_df), keys, how)
    if looks_small(dimension_df):
        dimension_df = dimension_df.hint("shuffle_hash")
    hot_key_hashes = hot_keys(fact_df if sample_from is None else sample_from, keys)
    if hot_key_hashes:
        return _salted_join(fact_df, dimension_df, keys, how, hot_key_hashes)
    return fact_df.join(dimension_df, keys, how)


class KeySet:
    """A usually small set of distinct keys for flagging rows, such as orphans or corrections.

    The keys are staged and counted, so a large table is shuffled only if they cannot be broadcast.
    """

    def __init__(self, keys: DataFrame) -> None:
        self._keys = stage(keys)
        self.is_broadcast = self._keys.count() <= MAX_BROADCAST_KEYS

    def mark(
        self, rows: DataFrame, name: str, *, sample_from: DataFrame | None = None
    ) -> DataFrame:
        """Add the flag column ``name``: true if the row's key is in the set, otherwise null."""
        on = self._keys.columns
        flags_df = self._keys.withColumn(name, lit(True))
        if self.is_broadcast:
            return rows.join(broadcast(flags_df), on, "left")
        return join_dimension(rows, flags_df, on, "left", sample_from=sample_from)


def _sample_hot_keys(keys_df: DataFrame, max_hot_keys: int) -> HotKeys:
    hashes_df = keys_df.sample(fraction=SAMPLE_FRACTION, seed=0).select(
        xxhash64("*").alias("hash")
    )
    # The rollup adds a grand total row with the sample size, which sorts first.
    counts = (
        hashes_df.rollup("hash")
        .count()
        .orderBy(desc("count"), "hash")
        .take(max_hot_keys + 1)
    )
    hot_key_hashes = defaultdict(list)
    for key_hash, count in counts[1:]:
        num_splits = ceil(
            count
            / max(counts[0]["count"] / max_hot_keys, HOT_KEY_ROWS * SAMPLE_FRACTION)
        )
        if num_splits > 1:
            # Salted keys hash to arbitrary partitions, so use more salts than needed to balance
            # the load.
            hot_key_hashes[4 << (num_splits - 1).bit_length()].append(key_hash)
    return dict(hot_key_hashes)


def _key_hash(fact_df: DataFrame, keys: Sequence[str]) -> Column:
    # Equal values of different types hash differently, so cast to the fact table's types first.
    return xxhash64(*[col(k).try_cast(fact_df.schema[k].dataType) for k in keys])


def _salted_join(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    keys: list[str],
    how: str,
    hot_key_hashes: HotKeys,
) -> DataFrame:
    key_hash = _key_hash(fact_df, keys)
    num_salts = coalesce(
        *[when(key_hash.isin(hashes), n) for n, hashes in hot_key_hashes.items()],
        lit(1),
    )
    # The input partition ID spreads even identical rows and, unlike rand(), is stable on retries.
    fact_salt = spark_partition_id() % num_salts
    dimension_salts = explode(sequence(lit(0), num_salts - 1))
    return (
        fact_df.withColumn(_SALT, fact_salt)
        .join(dimension_df.withColumn(_SALT, dimension_salts), [*keys, _SALT], how)
        .drop(_SALT)
    )

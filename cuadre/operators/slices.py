"""Aggregation by high-cardinality keys, with nearly as many distinct values as rows.

Such an aggregation holds all of a task's rows in memory. Spark sizes tasks by compressed bytes,
but a row of a few numbers takes at least ten times as much space in a hash table.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from cuadre.operators.rows import union_all
from cuadre.operators.skew import has_hot_key
from cuadre.sources.sizing import looks_small, compute_task_count


def apply_in_slices(
    transform: Callable[..., DataFrame], keys: Sequence[str], *dfs: DataFrame
) -> DataFrame:
    """Apply ``transform`` to the DataFrames. It must process each key independently.

    Large inputs are counted and shuffled once, into partitions whose size is independent of the
    input size. Grouping by ``keys``, or a superset, then needs no further shuffle. Hot keys that
    would overload a partition are processed separately, so that they are aggregated map-side.
    """
    if all(map(looks_small, dfs)):
        return transform(*dfs)
    keys_df = union_all(df.select(*keys) for df in dfs)
    num_partitions = compute_task_count(keys_df)
    is_hot_key = has_hot_key(keys_df, keys, num_partitions)
    repartitioned_dfs = [
        df.filter(~is_hot_key).repartition(num_partitions, *keys) for df in dfs
    ]
    return transform(*repartitioned_dfs).union(
        transform(*[df.filter(is_hot_key) for df in dfs])
    )

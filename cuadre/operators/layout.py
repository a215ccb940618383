"""Parquet file layouts that enable data skipping."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from cuadre.functions.columns import ColumnOrName

_ORIGIN = "_origin"


def range_partition_and_sort(
    df: DataFrame, order: Sequence[ColumnOrName], num_partitions: int | None = None
) -> DataFrame:
    """Sort globally, so that each written file and page covers a narrow range of values.

    Readers can then skip data using min/max statistics. A plain ``orderBy`` sends all equal values
    to one task; here the input partition ID breaks ties, so a hot value can span partitions.
    If ``num_partitions`` is not set, Spark chooses it based on the shuffle size.
    """
    partition_args = [num_partitions] if num_partitions else []
    return (
        df.withColumn(_ORIGIN, spark_partition_id())
        .repartitionByRange(*partition_args, *order, _ORIGIN)
        .drop(_ORIGIN)
        .sortWithinPartitions(*order)
    )

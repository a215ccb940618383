"""Tables with a gapless surrogate key sequence that continues across inserts."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, collect_set, isnull, lit
from pyspark.sql.types import StructType

from cuadre.execution import run_concurrently
from cuadre.functions.columns import ColumnOrName
from cuadre.loading.conforming import conform_by_position
from cuadre.loading.lines import (
    REJECTED_COLUMNS,
    build_completeness_check,
    parse_lines,
    refused,
)
from cuadre.maintenance.keys import ENGAGEMENT_ORDER
from cuadre.operators.constraints import REASON, apply_constraints
from cuadre.operators.numbering import add_sequence_column
from cuadre.operators.skew import KeySet, join_dimension
from cuadre.parameters import require
from cuadre.sources.inputs import Inputs
from cuadre.sources.schemas import INPUT_SCHEMAS
from cuadre.sources.staging import stage
from cuadre.sources.warehouse import Warehouse

REGISTER_COLUMNS = f"{INPUT_SCHEMAS['asesoria']}, lote int, linea bigint"

_FIRST_KEY = "first_key"


class SurrogateKeyTable:
    """A table with a surrogate ``key`` column followed by the columns in ``schema``.

    The next key is derived from the stored rows, so a failed insert leaves no gap. Each insert
    writes one partition, named after its first key. Finding the next key reads only the latest one.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        key: str,
        schema: str,
        start: int = 1,
        step: int = 1,
    ) -> None:
        require(step >= 1, "step must be at least 1")
        self._key = key
        self._start = start
        self._step = step
        self._columns = StructType.fromDDL(schema)
        self._table = warehouse.partitioned_table(
            name,
            _FIRST_KEY,
            f"{key} bigint, {schema}, {_FIRST_KEY} bigint",
            sort_by=[key],
        )

    def read(self) -> DataFrame:
        return self._table.read().drop(_FIRST_KEY)

    def next_key(self) -> int:
        """Return the highest stored key plus ``step``, or ``start`` if the table is empty."""
        first_keys = [int(value) for value in self._table.values()]
        if not first_keys:
            return self._start
        latest_partition = self._table.read().filter(col(_FIRST_KEY) == max(first_keys))
        return latest_partition.agg(F.max(self._key)).first()[0] + self._step

    def insert(
        self, df: DataFrame, order: Sequence[ColumnOrName], *, change: str | None
    ) -> None:
        """Conform ``df`` to the schema by position, assign keys in ``order`` and append it.

        The insert is atomic, and is skipped if the ``change`` label is already committed.
        """
        if change and self._table.includes(change):
            return
        first_key = self.next_key()
        conformed = conform_by_position(df, self._columns)
        keyed = add_sequence_column(
            conformed, self._key, order, start=first_key, step=self._step
        )
        self._table.append(
            keyed.withColumn(_FIRST_KEY, lit(first_key)), change=change, rebalance=False
        )


class SurrogateKeyRegistry:
    """Maps each natural key, defined by ``schema``, to a permanent surrogate ``key``."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        key: str,
        schema: str,
        start: int = 1,
        step: int = 1,
    ) -> None:
        self._key = key
        self._natural = StructType.fromDDL(schema)
        self._table = SurrogateKeyTable(warehouse, name, key, schema, start, step)

    def read(self) -> DataFrame:
        return self._table.read()

    def keyed(self, df: DataFrame) -> DataFrame:
        """Prepend the surrogate key to ``df``. It is null if any natural key column is null.

        New natural keys are registered first, in ascending order. Existing ones are reused, so the
        call is idempotent without a change label. The registry is not shuffled unless ``df`` has
        too many distinct keys to broadcast, and skewed keys are salted.
        """
        key_cols = self._natural.names
        keys = df.to(self._natural).dropna().distinct()
        key_set = KeySet(keys)

        def read_mappings() -> DataFrame:
            return (
                key_set.mark(self.read(), "_wanted").filter("_wanted").drop("_wanted")
            )

        self._table.insert(
            keys.join(read_mappings(), key_cols, "left_anti"), key_cols, change=None
        )
        joined = join_dimension(df, stage(read_mappings()), key_cols, "left")
        return joined.select(self._key, *df.columns)


def append_with_sequence(
    spark: SparkSession,
    data_dir: str,
    *,
    start: int = 5,
    step: int = 5,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the engagements, then each batch's valid lines, with one gapless key sequence.

    Batches that are already loaded are skipped. The last batch is replayed on purpose, so that
    every run exercises the crash recovery path.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    name = "engagement_register"
    register = SurrogateKeyTable(
        warehouse, name, "engagement_id", REGISTER_COLUMNS, start, step
    )
    quarantine = warehouse.table(f"{name}_quarantine", REJECTED_COLUMNS)

    initial_rows = inputs.engagements.withColumns(
        dict.fromkeys(("lote", "linea"), lit(None))
    )
    oldest_first = [asc_nulls_last(column) for column in ENGAGEMENT_ORDER]
    # Validate the lines and partition them by batch in one pass, regardless of the batch count.
    validated = apply_constraints(
        parse_lines(inputs.engagement_lines), [build_completeness_check()]
    )
    _, lines = run_concurrently(
        spark,
        [
            partial(register.insert, initial_rows, oldest_first, change="opening"),
            partial(stage, validated, partition_by="lote"),
        ],
    )
    batch_ids = sorted(lines.agg(collect_set("lote")).first()[0])
    for batch_id in batch_ids + batch_ids[-1:]:
        batch = lines.filter(col("lote") == batch_id)
        label = f"delivery-{batch_id}"
        valid_rows = batch.filter(isnull(REASON)).select(initial_rows.columns)
        writes = (
            partial(register.insert, valid_rows, ["linea"], change=label),
            partial(quarantine.append, refused(batch), change=label),
        )
        run_concurrently(spark, writes)
    return register.read()

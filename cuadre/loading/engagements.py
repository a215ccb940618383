"""Ingest engagement lines with a plain load, a constraint-checked append or an upsert."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.types import StructType

from cuadre.execution import cached, run_concurrently
from cuadre.functions.columns import all_not_null, fill_null
from cuadre.functions.dates import truncate_to_month
from cuadre.loading.lines import (
    LINE_KEY,
    LINE_RECENCY_ORDER,
    select_valid_lines,
    to_engagements,
    build_completeness_check,
    parse_lines,
    refused,
)
from cuadre.operators.constraints import (
    REASON,
    ForeignKey,
    KeyNotExists,
    Unique,
    apply_constraints,
)
from cuadre.operators.rows import select_max_per_key
from cuadre.operators.skew import KeySet, has_hot_key
from cuadre.rules import within_fee_limit
from cuadre.sources.inputs import Inputs
from cuadre.sources.partitions import PartitionedTable
from cuadre.sources.schemas import ENGAGEMENT_KEY, INPUT_SCHEMAS
from cuadre.sources.sizing import compute_task_count
from cuadre.sources.staging import stage
from cuadre.sources.warehouse import Warehouse

TYPED_COLUMNS = """
    linea bigint, id_profesional bigint, cod_empresa bigint, fee bigint, start_date date,
    end_date date
"""

ENGAGEMENTS = "engagements"
START_MONTH = "start_month"


def get_engagements_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the table shared by the load and the upsert, partitioned by start month.

    A key never spans partitions. Each partition is sorted by end date, which reports filter on.
    """
    schema = f"{INPUT_SCHEMAS['asesoria']}, change_kind string, {START_MONTH} date"
    return warehouse.partitioned_table(
        ENGAGEMENTS, START_MONTH, schema, sort_by=["fin_asesoria"]
    )


def add_storage_columns(engagements: DataFrame, change_kind: str = "kept") -> DataFrame:
    return engagements.withColumns(
        {
            "change_kind": lit(change_kind),
            START_MONTH: truncate_to_month("inicio_asesoria"),
        }
    )


def load_engagements(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load valid lines into a new typed table and quarantine the rest; return both."""
    warehouse = Warehouse(spark, output_dir)
    typed_table = warehouse.catalog_table("typed_lines")
    quarantine = warehouse.table("typed_lines_quarantine")
    columns = StructType.fromDDL(TYPED_COLUMNS).names

    lines = parse_lines(Inputs(spark, data_dir).engagement_lines)
    with cached(apply_constraints(lines, [build_completeness_check()])) as validated_df:
        run_concurrently(
            spark,
            [
                partial(
                    typed_table.rebuild,
                    TYPED_COLUMNS,
                    select_valid_lines(validated_df).select(*columns),
                ),
                partial(quarantine.publish, refused(validated_df)),
            ],
        )
    loaded_df = typed_table.read().withColumn("outcome", lit("loaded"))
    return loaded_df.union(quarantine.read().select(*columns, lit("quarantined")))


def validate_new_engagements(
    lines: DataFrame, engagements: DataFrame, staff: DataFrame, companies: DataFrame
) -> DataFrame:
    """Tag each parsed line with the first engagements table constraint it violates, if any."""
    existing_keys = engagements.select(*ENGAGEMENT_KEY).toDF(*LINE_KEY)
    incoming_keys = KeySet(lines.select(*LINE_KEY).distinct())
    duplicate_keys = (
        incoming_keys.mark(existing_keys, "offered")
        .filter("offered")
        .select(*LINE_KEY)
        .distinct()
    )
    return apply_constraints(
        lines,
        [
            build_completeness_check(),
            within_fee_limit("fee"),
            ForeignKey(
                "no_professional", "id_profesional", staff.select("id_profesional")
            ),
            ForeignKey("no_company", "cod_empresa", companies.select("cod_empresa")),
            KeyNotExists("duplicate", duplicate_keys),
            Unique("duplicate", LINE_KEY, prefer=["linea"]),
        ],
    )


def load_with_constraints(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Append lines that pass all constraints to the engagements table; return each line's outcome.

    Only the partitions for the lines' start months are read, and no existing row is rewritten. The
    append runs last, so a failed run is safe to retry. After a successful run, the same lines are
    rejected as duplicates.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    table = get_engagements_table(warehouse)
    if not table.exists():
        table.publish(add_storage_columns(inputs.engagements))
    lines = stage(parse_lines(inputs.engagement_lines))
    months = lines.select(truncate_to_month("start_date").alias(START_MONTH)).dropna()
    existing_df = table.read().filter(table.in_partitions_of(months))
    validated_df = stage(
        validate_new_engagements(lines, existing_df, inputs.staff, inputs.companies)
    )

    outcomes = validated_df.select(
        "linea", fill_null(REASON, "loaded").alias("outcome")
    )
    load_log, _ = run_concurrently(
        spark,
        [
            partial(warehouse.table("engagements_load_log").publish, outcomes),
            partial(
                warehouse.table("engagements_refused").publish, refused(validated_df)
            ),
        ],
    )
    table.append(
        add_storage_columns(
            to_engagements(select_valid_lines(validated_df)), "inserted"
        )
    )
    return load_log


def _merge_by_key_lookup(
    existing_df: DataFrame, updates: DataFrame, update_keys: KeySet
) -> DataFrame:
    """Merge by looking up existing rows in ``update_keys``, which avoids shuffling those rows."""
    key = list(ENGAGEMENT_KEY)
    flagged_df = update_keys.mark(existing_df, "replaced")
    unchanged_df = add_storage_columns(flagged_df.filter(isnull("replaced")))
    matched_keys = flagged_df.filter("replaced").select(*key, "replaced").distinct()
    upserted_df = add_storage_columns(
        updates.join(matched_keys, key, "left")
    ).withColumn("change_kind", when(col("replaced"), "updated").otherwise("inserted"))
    return unchanged_df.unionByName(upserted_df).drop("replaced")


def _merge_by_range_sort(existing_df: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge by range-partitioning both inputs on start date, with one range per task.

    Each range spans few months, so it can be written without another shuffle. The few hot keys that
    would skew a partition are merged separately.
    """
    key, is_new = list(ENGAGEMENT_KEY), col("_new")
    combined_df = existing_df.withColumn("_new", lit(False))
    combined_df = combined_df.unionByName(updates.withColumn("_new", lit(True)))
    num_partitions = compute_task_count(combined_df)
    is_hot_key = has_hot_key(existing_df, key, num_partitions)

    key_window = Window.partitionBy(*key)
    is_matched = all_not_null(*key) & (
        F.min(is_new).over(key_window) != F.max(is_new).over(key_window)
    )
    change_kind = (
        when(~is_new, "kept").when(col("_meet"), "updated").otherwise("inserted")
    )
    non_skewed_df = (
        combined_df.filter(~is_hot_key)
        .repartitionByRange(
            num_partitions, "inicio_asesoria", "id_profesional", "cod_empresa"
        )
        .withColumn("_meet", is_matched)
        .filter(is_new | ~col("_meet"))
    )
    merged_df = (
        add_storage_columns(non_skewed_df)
        .withColumn("change_kind", change_kind)
        .drop("_new", "_meet")
    )
    hot_updates = updates.filter(is_hot_key)
    hot_merged_df = _merge_by_key_lookup(
        existing_df.filter(is_hot_key), hot_updates, KeySet(hot_updates.select(key))
    )
    return merged_df.unionByName(hot_merged_df.hint("rebalance", START_MONTH))


def merge_engagements(
    table: PartitionedTable, initial_df: DataFrame, updates: DataFrame
) -> DataFrame:
    """Upsert ``updates``, replacing all rows with a matching key, and return the whole table.

    ``updates`` must have one row per key, and ``initial_df`` seeds the table on its first write.
    Only the affected month partitions are rewritten, and their rows are shuffled once.
    ``change_kind`` records whether this merge kept, updated or inserted each row.
    """
    key = list(ENGAGEMENT_KEY)
    table_exists = table.exists()
    partition_filter = table.in_partitions_of(add_storage_columns(updates))
    existing_df = (
        table.read().filter(partition_filter) if table_exists else initial_df
    ).select(updates.columns)
    update_keys = KeySet(updates.select(key))
    write = table.replace_partitions if table_exists else table.publish
    if update_keys.is_broadcast:
        write(_merge_by_key_lookup(existing_df, updates, update_keys))
    else:
        write(_merge_by_range_sort(existing_df, updates), rebalance=False)
    change_kind = when(partition_filter, col("change_kind")).otherwise("kept")
    return table.read().select(*updates.columns, change_kind.alias("change_kind"))


def upsert_engagements(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest valid line per key into the engagements table and publish the result."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    quarantine = warehouse.table("engagements_ignored")
    with cached(
        apply_constraints(
            parse_lines(inputs.engagement_lines), [build_completeness_check()]
        )
    ) as validated_df:
        latest_df = to_engagements(
            select_max_per_key(
                select_valid_lines(validated_df), LINE_KEY, LINE_RECENCY_ORDER
            )
        )
        updates, _ = run_concurrently(
            spark,
            [
                partial(stage, latest_df),
                partial(quarantine.publish, refused(validated_df)),
            ],
        )
    return merge_engagements(
        get_engagements_table(warehouse), inputs.engagements, updates
    )

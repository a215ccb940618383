from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, count, lit, md5, xxhash64

from cuadre.operators.rows import create_local_df
from cuadre.operators.zorder import interleave_bits, z_order_by
from cuadre.sources.inputs import Inputs
from cuadre.sources.planning import profile_query
from cuadre.sources.search import get_bloom_filter_options, store_for_search
from tests.support.compare import bag, collect_tuples
from tests.support.plans import max_partition_share
from tests.support.session import NO_COALESCE_CONF, configured


def search(df, condition):
    return profile_query(df.filter(condition).agg(count("*")))


def test_interleave_bits_alternates_between_rank_columns(spark):
    ranks_df = create_local_df(
        spark, [(0b11, 0b00, 0b01), (1023, 1023, 1023)], "a int, b int, c int"
    )
    assert collect_tuples(ranks_df.select(interleave_bits(["a", "b", "c"]))) == [
        (0b100_101,),
        (2**30 - 1,),
    ]


def test_single_layout_enables_data_skipping_on_each_search_column(
    spark, large_data, warehouse
):
    loans = Inputs(spark, large_data).loans
    table = warehouse.catalog_table("loans")
    with configured(spark, NO_COALESCE_CONF | {"spark.sql.shuffle.partitions": "200"}):
        store_for_search(table, loans, ["alumnoid", "libroid"], ["fecha_termino"])
    stored_df, row_count = table.read(), loans.count()
    assert stored_df.count() == row_count and stored_df.exceptAll(loans).isEmpty()

    files = [pq.read_table(urlparse(file).path) for file in stored_df.inputFiles()]
    samples = loans.dropna().orderBy(xxhash64(*loans.columns)).take(4)
    for column in ("fecha_termino", "alumnoid", "libroid"):
        values_per_file = [file[column].drop_null().to_pylist() for file in files]
        ranges = [(min(values), max(values)) for values in values_per_file if values]
        files_matched = sum(
            low <= row[column] <= high for row in samples for low, high in ranges
        )
        rows_read = sum(
            search(stored_df, col(column) == row[column]).rows_read for row in samples
        )
        assert (
            files_matched / len(samples) < len(files) / 2
            and rows_read / len(samples) < row_count / 3
        )


def test_bloom_filters_skip_row_groups_that_min_max_stats_cannot(spark, warehouse):
    df = spark.range(20_000, numPartitions=1).select(
        md5(col("id").cast("string")).alias("k")
    )
    condition = col("k") == md5(lit("7"))
    row_group_options = {"parquet.block.row.count.limit": 1000}
    rows_read = []
    for name, options in (
        ("plain", {}),
        ("filtered", get_bloom_filter_options(["k"], 1000)),
    ):
        warehouse.catalog_table(name).create_from(df, **row_group_options, **options)
        profile = search(warehouse.catalog_table(name).read(), condition)
        assert profile.result[0] == 1
        rows_read.append(profile.rows_read)
    assert rows_read[0] == 20_000 and rows_read[1] <= 2000


@pytest.mark.parametrize("size", [0, 3000])
def test_z_order_preserves_nulls_long_strings_and_duplicates_without_skew(spark, size):
    value_expr = "if(id % 3 = 0, 0, id)"
    df = spark.range(size, numPartitions=16).selectExpr(
        f"nullif({value_expr} % 50, 7) AS n",
        f"repeat(string({value_expr}), 40) AS text",
        "NULL::date AS never",
    )
    with configured(spark, NO_COALESCE_CONF):
        z_ordered_df = z_order_by(df, df.columns)
        assert bag(z_ordered_df) == bag(df)
        assert not size or max_partition_share(z_ordered_df) < 1 / 4

"""Optimise a single copy of a table for data skipping on any of several columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cuadre.operators.zorder import z_order_by
from cuadre.sources.catalog import CatalogTable

# A Parquet page is the smallest unit a reader can skip. Target this many pages per table, subject
# to the rows-per-page bounds.
TARGET_PAGE_COUNT = 1024
MIN_PAGE_ROWS, MAX_PAGE_ROWS = 20, 20_000
PAGES_PER_ROW_GROUP = 64


def get_data_skipping_options(row_count: int) -> dict[str, int]:
    """Return Parquet options that size pages and row groups for effective data skipping."""
    page_rows = min(max(row_count // TARGET_PAGE_COUNT, MIN_PAGE_ROWS), MAX_PAGE_ROWS)
    return {
        "parquet.page.row.count.limit": page_rows,
        "parquet.block.row.count.limit": page_rows * PAGES_PER_ROW_GROUP,
    }


def get_bloom_filter_options(
    columns: Sequence[str], row_group_rows: int
) -> dict[str, object]:
    """Return Parquet Bloom filter options that let point lookups skip non-matching row groups.

    Min/max statistics cannot rule out a value within their range. If a column is fully
    dictionary-encoded in a row group, Parquet uses the dictionary and writes no Bloom filter.
    """
    return {
        f"parquet.bloom.filter.{setting}#{column}": value
        for column in columns
        for setting, value in (("enabled", True), ("expected.ndv", row_group_rows))
    }


def store_for_search(
    table: CatalogTable,
    rows: DataFrame,
    by_value: Sequence[str],
    by_range: Sequence[str] = (),
) -> None:
    """Write ``rows`` Z-ordered by all search columns, with Bloom filters on ``by_value``."""
    page_options = get_data_skipping_options(rows.count())
    bloom_options = get_bloom_filter_options(
        by_value, page_options["parquet.block.row.count.limit"]
    )
    table.create_from(
        z_order_by(rows, [*by_range, *by_value]), **page_options, **bloom_options
    )

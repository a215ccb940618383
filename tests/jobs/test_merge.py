"""Test merging a set of corrections too large to broadcast, using synthetic data."""

from collections import Counter

import pytest
from pyspark.sql.functions import input_file_name

from cuadre.loading.engagements import merge_engagements, get_engagements_table
from cuadre.operators import skew
from cuadre.sources import sizing
from tests.support.compare import bag
from tests.support.session import NO_BROADCAST_CONF, configured


def engagements(range_df, professional_id_expr, fee):
    """Build engagements with one merge key per professional. Professional 5 has a null company."""
    return range_df.selectExpr(f"{professional_id_expr} AS id").selectExpr(
        "id AS id_profesional",
        "nullif(id, 5) AS cod_empresa",
        f"{fee}L AS honorario",
        "date_add(DATE '2024-01-01', int(id % 60)) AS inicio_asesoria",
        "DATE '2024-06-01' AS fin_asesoria",
    )


@pytest.fixture
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(sizing, "TASK_ROWS", 100)
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 10)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    with configured(spark, NO_BROADCAST_CONF):
        yield


def test_large_merge_bounds_rows_per_task(spark, warehouse, as_if_large):
    # Professionals 0 and 1 are hot keys with 500 rows each; 2 to 99 have two rows, the rest one.
    range_df = spark.range(3098, numPartitions=4)
    existing_df = engagements(range_df, "if(id < 2100, id % 2000, id % 2)", 1)
    corrections_df = engagements(spark.range(0, 2500, 5), "id", 2)
    unchanged_rows = Counter(
        {
            (*row, "kept"): count
            for row, count in bag(existing_df).items()
            if row[0] % 5 or row[0] == 5
        }
    )
    upserted_rows = Counter(
        (*row, "updated" if row[0] < 2000 and row[0] != 5 else "inserted")
        for row in bag(corrections_df)
    )

    merged_df = merge_engagements(
        get_engagements_table(warehouse), existing_df, corrections_df
    )
    assert bag(merged_df) == unchanged_rows + upserted_rows
    rows_per_file = bag(
        merged_df.filter("id_profesional > 1").select(input_file_name())
    )
    assert max(rows_per_file.values()) <= 150 and len(rows_per_file) < 40

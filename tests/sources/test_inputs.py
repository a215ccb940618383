from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cuadre.sources import code_lists
from cuadre.sources.folders import get_checkpoint_dir
from cuadre.sources.inputs import Inputs, SchemaError
from cuadre.sources.schemas import INPUT_SCHEMAS
from tests.support.plans import get_formatted_plan
from tests.support.session import NO_BROADCAST_CONF, configured


def test_sample_tables_match_declared_schemas(spark, sample_data):
    Inputs(spark, sample_data).verify(INPUT_SCHEMAS)


def test_all_schema_errors_are_reported_together(spark, tmp_path):
    pq.write_table(pa.table({"o_orderkey": ["1"]}), tmp_path / "orders.parquet")
    with pytest.raises(SchemaError) as exc_info:
        Inputs(spark, str(tmp_path)).verify(["orders", "persona"])
    assert str(exc_info.value).split("; ") == [
        "orders.o_orderkey should be bigint but is string",
        "orders.o_totalprice should be double but is missing",
        "persona cannot be read (PATH_NOT_FOUND)",
    ]


@pytest.mark.parametrize(
    "limit, join", [(10**6, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_code_lists_are_broadcast_only_within_limit(
    spark, sample_data, monkeypatch, limit, join
):
    monkeypatch.setattr(code_lists, "MAX_BROADCAST_BYTES", limit)
    inputs = Inputs(spark, sample_data)
    with configured(spark, NO_BROADCAST_CONF):
        assert join in get_formatted_plan(
            inputs.staff.join(inputs.codes.lookup("afp", "cod_afp"), "cod_afp")
        )


def make_cluster_session(checkpoint_dir):
    session = Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = make_cluster_session("/shared/checkpoints")
    get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("/shared/checkpoints")


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session(None))

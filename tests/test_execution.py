import pytest

from cuadre.execution import run_concurrently
from cuadre.session import sql_defaults


def test_actions_inherit_job_group_and_preserve_result_order(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "month-end")
    try:
        actions = [
            lambda: sc.getLocalProperty("spark.jobGroup.id"),
            spark.range(3).count,
        ]
        assert run_concurrently(spark, actions) == ["month-end", 3]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def test_exception_propagates_after_other_actions_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(3).count())]
        )
    assert counts == [3]


def test_sql_defaults_apply_only_to_unset_keys_and_revert_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with sql_defaults(spark, {configured_key: "3", unset_key: "3"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "3")
    assert spark.conf.get(unset_key, None) is None

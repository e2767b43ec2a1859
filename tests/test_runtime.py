from __future__ import annotations

from unittest.mock import Mock

import pytest

from roadrisk import runtime
from roadrisk.errors import RoadRiskError, TooLargeError
from tests.support import get_physical_plan, collect_sorted_rows


def test_materialize_writes_to_shared_dir(spark):
    shared_dir = runtime.get_shared_dir(spark).removeprefix("file:")
    assert all(
        shared_dir in path for path in runtime.materialize(spark.range(5)).inputFiles()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_dir_has_no_local_fallback_on_cluster(master):
    mock_spark = Mock(**{"conf.get.return_value": None, "sparkContext.master": master})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RoadRiskError, match=runtime.CHECKPOINT_SETTING):
        runtime.get_shared_dir(mock_spark)


def test_collect_raises_when_row_limit_is_exceeded(spark):
    assert len(runtime.collect_with_row_limit(spark.range(3), 3, "rows")) == 3
    with pytest.raises(TooLargeError):
        runtime.collect_with_row_limit(spark.range(4), 3, "rows")


@pytest.mark.parametrize(("width", "is_broadcast"), [(10, True), (1000, False)])
def test_broadcasts_only_within_byte_limit(spark, width, is_broadcast):
    right_df = spark.range(3).selectExpr(
        "id", f"array(struct(repeat('x', {width}))) AS nested"
    )
    with runtime.session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        joined_df = spark.range(9).join(
            runtime.broadcast_if_small(right_df, limit=1000), "id"
        )
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
        assert collect_sorted_rows(joined_df, "id") == [(0,), (1,), (2,)]


def test_session_settings_are_restored_after_exception(spark):
    original_conf = spark.conf.getAll
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.sql.caseSensitive": "true"}
    with pytest.raises(KeyError), runtime.session_settings(spark, overrides):
        raise KeyError
    assert spark.conf.getAll == original_conf

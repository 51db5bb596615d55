from unittest.mock import Mock

import pytest

from tallyhouse.session import (
    checkpoint,
    scratch_table,
    get_scratch_dir,
    run_concurrently,
)


def fake_cluster_session(configured_dir, checkpoint_dir=None):
    """Return a mock SparkSession that appears to run on a YARN cluster."""
    session = Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = checkpoint_dir
    session.conf.get.return_value = configured_dir
    return session


def test_scratch_data_is_written_to_shared_dir(spark):
    scratch_dir = get_scratch_dir(spark).removeprefix("file:")
    assert all(
        scratch_dir in file for file in scratch_table(spark.range(3)).inputFiles()
    )
    assert (
        "ReliableCheckpointRDD"
        in checkpoint(spark.range(3)).rdd.toDebugString().decode()
    )


@pytest.mark.parametrize(
    ("in_use", "changes"),
    [(None, 1), ("hdfs://nn/other/app", 1), ("hdfs://nn/shared/app", 0)],
)
def test_config_determines_scratch_dir(in_use, changes):
    session = fake_cluster_session("hdfs:///shared", in_use)
    get_scratch_dir(session)
    assert session.sparkContext.setCheckpointDir.call_count == changes


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)

"""Spark session setup, the shared scratch directory, and concurrent execution of actions."""

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins on a hot key rely on adaptive query execution to split the skewed partition.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 partitions Spark records only average block sizes, which would hide the skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # These three reduce planning and codegen overhead, which dominates short jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Local tasks are small, so large memory pages waste time and large partitions leave cores idle.
LOCAL_SPARK_CONF = {
    "spark.buffer.pageSize": "2m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}

# Tables take about a third less space than with Snappy, Spark's default.
PARQUET_CODEC = "zstd"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("tallyhouse")
    if master:
        builder.master(master).config(
            map=LOCAL_SPARK_CONF if _is_local_master(master) else {}
        )
    return builder.config(map={**SPARK_CONF, **(settings or {})}).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    return _is_local_master(spark.sparkContext.master)


def _is_local_master(master: str) -> bool:
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the application's directory under ``spark.checkpoint.dir``, shared by all executors."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or urlsplit(configured_dir).path.lstrip(".") not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a new path under the shared scratch directory."""
    return output_dir or f"{get_scratch_dir(spark)}/run-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared scratch directory, so they survive executor loss."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` as a scratch Parquet table, so the optimiser knows their true size.

    A checkpoint keeps the size estimate of its plan, and joins multiply estimates. A small
    DataFrame can then look too large to broadcast, and in a loop the estimate grows without bound.
    """
    path = resolve_output_dir(rows.sparkSession, None)
    rows.write.parquet(path, compression=PARQUET_CODEC)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

"""Read tables as streams, and merge a stream into a stored table with exactly-once semantics."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from os.path import commonprefix

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources.files import resolve_table_paths, table_path
from tallyhouse.sources.folders import qualify_path
from tallyhouse.sources.journal import CommitLog
from tallyhouse.sources.tables import StoredTable, open_table

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Merges a micro-batch into the table. It must commit once, passing on the ``batch`` keyword argument.
MergeFunction = Callable[..., None]


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings: run until caught up, or indefinitely at an ``interval`` like '1 minute'."""

    files_per_batch: int = 10_000
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


def read_stream(
    target_table: StoredTable,
    input_dir: str,
    name: str,
    schema: StructType,
    trigger_config: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Read a source table's files as a stream for ``target_table``. Fails if the source is missing.

    New partitions of a stored table are only picked up between runs. Raises ``ValueError`` if a
    repair or load has rewritten a previously streamed partition, as its rows would be double-counted.
    """
    spark = target_table.spark
    source_paths = sorted(
        qualify_path(spark, path)
        for path in resolve_table_paths(spark, input_dir, name)
    )
    is_stored_table = open_table(spark, input_dir, name).exists
    if is_stored_table and trigger_config.interval:
        raise ValueError(
            f"a running stream cannot see new parts of {name}; run it after each load"
        )
    source_log = CommitLog(spark, f"{target_table.path}/follows/{name}")
    if (
        is_stored_table
        and source_log.latest
        and not set(source_log.latest["folders"]) <= set(source_paths)
    ):
        raise ValueError(
            f"{name} was moved or rewritten since it was streamed; use a new output"
        )
    if source_log.latest != {"folders": source_paths}:
        source_log.add({"folders": source_paths})
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", trigger_config.files_per_batch)
        # By default, Spark skips files more than a week older than the newest file it has seen.
        .option("maxFileAge", "36500d")
        .parquet(
            _build_glob_pattern(
                source_paths or [qualify_path(spark, table_path(input_dir, name))]
            )
        )
    )


def _build_glob_pattern(paths: list[str]) -> str:
    """Combine directory or file paths into a glob, as a file stream takes one directory or pattern."""
    parent = commonprefix(paths).rpartition("/")[0] + "/"
    return parent + "{" + ",".join(path.removeprefix(parent) for path in paths) + "}"


def merge_stream_into_table(
    table: StoredTable,
    stream: DataFrame,
    merge_fn: MergeFunction,
    trigger_config: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Merge every micro-batch into the table, and return the table's rows when the stream ends.

    Each batch ID is committed together with the batch's rows. When Spark replays the last batch
    after a restart, the merge is skipped if that batch has already been committed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.notes.get("batch", -1):
            merge_fn(batch_df, batch=batch_id)
        else:
            # Stateful operators save their state only if the batch is actually computed.
            batch_df.write.format("noop").mode("append").save()

    trigger_kwargs = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    with _use_rocksdb_state_store(stream.sparkSession):
        query = (
            stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{table.path}/stream")
            .trigger(**trigger_kwargs)
            .foreachBatch(process_batch)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not table.exists:
        merge_fn(table.spark.createDataFrame([], stream.schema), batch=-1)
    return table.read()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB unless a provider is configured. State never expires, so keep it off the heap."""
    if spark.conf.get(STATE_STORE_PROVIDER_KEY, None):
        yield
        return
    spark.conf.set(STATE_STORE_PROVIDER_KEY, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE_PROVIDER_KEY)

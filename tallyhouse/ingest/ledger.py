"""A persistent ledger of every delivery and its load outcome."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import day_of
from tallyhouse.ingest.deliveries import (
    LOADED,
    NO_PARENT,
    REPEATED_KEY,
    validate_record_deliveries,
    validate_smb_deliveries,
    get_loaded_rows,
)
from tallyhouse.ingest.validation import build_column_casts
from tallyhouse.operators.joins import filter_by_keys, union_by_name
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import (
    RawTableCatalog,
    content_digest,
    compute_fingerprint,
    read_inbound,
    require_separate_output,
)
from tallyhouse.sources.schemas import DELIVERED_TABLES, SMBS, TableSpec
from tallyhouse.sources.tables import StoredTable, open_table, assign_partition

BatchOffsets = Mapping[str, int]


class ChangedInputError(ValueError):
    """Raised when a raw table has changed since earlier deliveries were validated against it."""


class DeliveryLedger:
    """Stores the outcome of every delivery, tagged with the ``batch`` that last validated it.

    Writing a batch is the single commit point. The loaded tables, the quarantine and the
    incremental models are all derived from the ledger, so after an interrupted run they catch up
    without loading a row twice. The outcomes always match those of one run over all deliveries.

    The inbound tables may hold all deliveries or only the new ones. The raw tables must not change
    after the first run; a run that detects a change raises ``ChangedInputError``.
    """

    def __init__(
        self, spark: SparkSession, input_dir: str, output_dir: str | None
    ) -> None:
        self.spark = spark
        self.input_dir = input_dir
        self.output_dir = require_separate_output(spark, input_dir, output_dir)
        self.raw = RawTableCatalog(spark, input_dir)
        self.verdicts = {
            t: self.output(f"ledger/{t.inbound_name}") for t in DELIVERED_TABLES
        }

    def output(self, name: str) -> StoredTable:
        """Open a table in the ledger's output directory."""
        return open_table(self.spark, self.output_dir, name)

    def take_in(self, *tables: TableSpec) -> None:
        """Validate and record new deliveries for one table or sibling tables, parents first."""
        if parents := {table.parent for table in tables} - {None}:
            self.take_in(*parents)
        run_concurrently(self.spark, *[partial(self._judge, table) for table in tables])

    def position(self) -> BatchOffsets:
        """Return each table's latest batch number. Jobs save these offsets to read incrementally."""
        return {
            table.name: ledger_table.notes.get("batch", 0)
            for table, ledger_table in self.verdicts.items()
        }

    def decided(self, table: TableSpec, since: BatchOffsets | None = None) -> DataFrame:
        """Return uncast deliveries with their outcomes, limited to batches after ``since`` if given."""
        outcomes = self.verdicts[table].read()
        return (
            outcomes.filter(F.col("batch") > since[table.name]) if since else outcomes
        )

    def loaded(self, table: TableSpec) -> DataFrame:
        """Return the loaded deliveries with typed values, ``delivery_id`` and ``received_at``."""
        return get_loaded_rows(self.decided(table), table)

    def news(self, table: TableSpec, since: BatchOffsets | None = None) -> DataFrame:
        """Return typed deliveries that may have been added to the table or superseded in it."""
        valid = self.decided(table, since).filter(
            F.col("outcome").isin(LOADED, REPEATED_KEY)
        )
        return valid.withColumns(build_column_casts(table))

    def records(self, table: TableSpec) -> DataFrame:
        """Return the union of raw and loaded rows. SMBs are not deduplicated by key."""
        return union_by_name(
            [self.raw[table], self.loaded(table).select(table.columns)]
        )

    def _judge(self, table: TableSpec) -> None:
        ledger_table = self.verdicts[table]
        deliveries = read_inbound(self.spark, self.input_dir, table)
        raw_state = self._checked_raw_state(table)
        if ledger_table.exists:
            deliveries = self._open_cases(deliveries, table)
            if deliveries.isEmpty():
                return
        if table is SMBS:
            outcomes = validate_smb_deliveries(deliveries)
        else:
            outcomes = validate_record_deliveries(
                deliveries, table, self.raw[table], self.records(table.parent)
            )
        batch_id = self.position()[table.name] + 1
        batch_df = assign_partition(
            outcomes.withColumn("batch", F.lit(batch_id)), day_of("received_at")
        )
        ledger_table.upsert(batch_df, ["delivery_id"], batch=batch_id, raw=raw_state)

    def _checked_raw_state(self, table: TableSpec) -> dict[str, str]:
        """Verify that the raw table is unchanged and return its file fingerprint and content digest.

        Contents are compared only if the fingerprint differs, such as after a move or a rewrite.
        """
        saved_state = self.verdicts[table].notes.get("raw")
        fingerprint = compute_fingerprint(self.spark, self.input_dir, [table])
        if saved_state and saved_state["files"] == fingerprint:
            return saved_state
        digest = content_digest(self.raw[table])
        if saved_state and saved_state["content"] != digest:
            raise ChangedInputError(
                f"{table.name} has changed since the first run on {self.output_dir}; "
                f"send new rows through {table.inbound_name}, or start a new output folder"
            )
        return {"files": fingerprint, "content": digest}

    def _open_cases(self, deliveries: DataFrame, table: TableSpec) -> DataFrame:
        """Return the deliveries that need to be validated or revalidated.

        These are new deliveries and, for child tables, orphans whose parent has since been loaded
        and earlier deliveries that share a primary key with either group.
        """
        processed = self.decided(table)
        pending = deliveries.join(processed, "delivery_id", "left_anti")
        if parent := table.parent:
            orphans = processed.filter(F.col("outcome") == NO_PARENT)
            pending = union_by_name(
                [pending, filter_by_keys(orphans, self.loaded(parent), parent.key)]
            )
            pending = union_by_name(
                [pending, filter_by_keys(processed, pending, table.key)]
            )
        return pending.select(deliveries.columns)

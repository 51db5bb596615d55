"""Sync the stored raw tables and their quarantine tables with the ledger."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import day_of
from tallyhouse.ingest.deliveries import (
    get_latest_smbs,
    get_loaded_rows,
    get_rejected_rows,
)
from tallyhouse.ingest.ledger import DeliveryLedger
from tallyhouse.operators.joins import union_by_name
from tallyhouse.quality.stored_repairs import FEES_CHECKED
from tallyhouse.session import run_concurrently
from tallyhouse.sources.schemas import DELIVERED_TABLES, SMBS, TableSpec
from tallyhouse.sources.tables import (
    StoredTable,
    collect_partition_names,
    assign_partition,
)


def load(ledger: DeliveryLedger, *siblings: TableSpec) -> None:
    """Validate deliveries for the given tables and their ancestors, then load or quarantine each."""
    required_tables = set(siblings)
    for table in reversed(DELIVERED_TABLES):
        required_tables |= {table.parent} if table in required_tables else set()
    tables = [table for table in DELIVERED_TABLES if table in required_tables]
    run_concurrently(
        ledger.spark,
        partial(ledger.take_in, *siblings),
        *[partial(_initialize_from_raw, ledger, table) for table in tables],
    )
    run_concurrently(
        ledger.spark,
        partial(_write_loaded_rows, ledger, tables),
        *[partial(_quarantine_rejected_rows, ledger, table) for table in tables],
    )


def _initialize_from_raw(ledger: DeliveryLedger, table: TableSpec) -> None:
    ledger.output(table.name).start_with(lambda: ledger.raw[table])


def _write_loaded_rows(ledger: DeliveryLedger, tables: Sequence[TableSpec]) -> None:
    """Write loaded rows, parent tables first so that readers never see an orphaned row."""
    _write_smbs(ledger)
    for table in tables[1:]:
        target = ledger.output(table.name)
        if days := _get_changed_days(ledger, table, target):
            loaded = get_loaded_rows(ledger.verdicts[table].read(days), table)
            _write_daily_partitions(ledger, target, loaded, table.columns, days)


def _write_smbs(ledger: DeliveryLedger) -> None:
    """Upsert only the SMBs whose latest delivery is new, preserving repairs made to the others."""
    target = ledger.output(SMBS.name)
    last_batch_id = target.notes.get("ledger", {}).get(SMBS.name, 0)
    updates = get_latest_smbs(ledger.loaded(SMBS)).filter(
        F.col("batch") > last_batch_id
    )
    if last_batch_id < ledger.position()[SMBS.name] and not updates.isEmpty():
        merged = union_by_name(
            [target.read().join(updates, "smb_id", "left_anti"), updates]
        )
        target.replace(
            merged.select(SMBS.columns), **target.notes | {"ledger": ledger.position()}
        )


def _quarantine_rejected_rows(ledger: DeliveryLedger, table: TableSpec) -> None:
    quarantine = ledger.output(f"quarantine/{table.inbound_name}")
    days = _get_changed_days(ledger, table, quarantine)
    if days or not quarantine.exists:
        rejected = get_rejected_rows(ledger.verdicts[table].read(days))
        _write_daily_partitions(
            ledger, quarantine, rejected, [*table.inbound_schema.names, "outcome"], days
        )


def _get_changed_days(
    ledger: DeliveryLedger, table: TableSpec, target: StoredTable
) -> list[str]:
    if last_offsets := target.notes.get("ledger"):
        return collect_partition_names(
            assign_partition(ledger.decided(table, last_offsets), day_of("received_at"))
        )
    return list(ledger.verdicts[table].parts)


def _write_daily_partitions(
    ledger: DeliveryLedger,
    target: StoredTable,
    deliveries: DataFrame,
    columns: Sequence[str],
    days: Sequence[str],
) -> None:
    """Partition by arrival date and overwrite only the partitions in ``days``."""
    df = assign_partition(deliveries, day_of("received_at")).drop(
        *set(deliveries.columns) - set(columns)
    )
    checked_partitions = [
        name for name in target.notes.get(FEES_CHECKED, []) if name not in days
    ]
    metadata = {"ledger": ledger.position(), FEES_CHECKED: checked_partitions}
    target.put_parts(df, drop=days, regroup=False, **metadata)

"""Jobs that load the raw tables and their deliveries.

The input is never modified. Raw tables are written to the output directory under their own names,
and rejected deliveries under ``quarantine``.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.ingest import constraints, lateness
from tallyhouse.ingest.deliveries import build_load_report, with_change_type
from tallyhouse.ingest.first_load import read_verified, profile_columns
from tallyhouse.ingest.ledger import DeliveryLedger
from tallyhouse.ingest.loading import load
from tallyhouse.operators.joins import filter_by_keys, union_by_name
from tallyhouse.session import resolve_output_dir, run_concurrently
from tallyhouse.sources.files import RawTableCatalog, read_inbound, read_raw
from tallyhouse.sources.schemas import (
    DELIVERED_TABLES,
    EVENTS,
    INVOICES,
    RAW_TABLES,
    RECONCILIATIONS,
    SMBS,
    TableSpec,
)
from tallyhouse.sources.tables import open_table, publish

log = logging.getLogger(__name__)


def load_raw_tables(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fully reload the six raw tables and return their row counts, null counts and maximum lengths.

    Nothing is written if any file has the wrong schema. Rows that violate a constraint are written
    unchanged and counted in the ``broken_constraints`` table.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    read_tasks = [
        partial(read_verified, spark, input_dir, table) for table in RAW_TABLES
    ]
    raw = dict(zip(RAW_TABLES, run_concurrently(spark, *read_tasks)))
    write_tasks = [
        partial(open_table(spark, output_dir, t.name).prepare, raw[t])
        for t in RAW_TABLES
    ]
    constraint_report, *commits = run_concurrently(
        spark,
        lambda: publish(
            constraints.broken_constraints(raw), output_dir, "broken_constraints"
        ),
        *write_tasks,
    )
    for table_name, column, rule, _, violation_count, _ in constraint_report.filter(
        "violations > 0"
    ).collect():
        log.warning(
            "%s.%s breaks %s in %d rows", table_name, column, rule, violation_count
        )
    # RAW_TABLES lists parents first, so they become visible to readers before their children.
    for commit in commits:
        commit()
    return union_by_name(
        profile_columns(read_raw(spark, output_dir, table), table)
        for table in RAW_TABLES
    )


def load_smbs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the valid SMB deliveries and return the full table with each row's ``change``."""
    ledger = DeliveryLedger(spark, input_dir, output_dir)
    load(ledger, SMBS)
    return with_change_type(ledger.output(SMBS.name).read(), ledger.raw[SMBS])


def load_invoices(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load delivered SMBs, then append new invoices. Return each invoice delivery's outcome."""
    return _load_and_report(DeliveryLedger(spark, input_dir, output_dir), INVOICES)


def load_payment_events(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load SMBs and invoices, then append new events. Return each event delivery's outcome."""
    return _load_and_report(DeliveryLedger(spark, input_dir, output_dir), EVENTS)


def load_reconciliations(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load SMBs and invoices, then append new reconciliations. Return each one's outcome."""
    return _load_and_report(
        DeliveryLedger(spark, input_dir, output_dir), RECONCILIATIONS
    )


def constraint_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Dry-run the loads and return every rule that each delivery violates. Nothing is written."""
    inbound = {
        table: read_inbound(spark, input_dir, table) for table in DELIVERED_TABLES
    }
    return constraints.constraint_violations(inbound, RawTableCatalog(spark, input_dir))


def broken_constraints(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the raw tables' primary key, not-null, length and foreign key violation counts."""
    report = constraints.broken_constraints(RawTableCatalog(spark, input_dir))
    return publish(report, output_dir, "broken_constraints")


def delivery_lateness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report late and out-of-order arrivals of new records, to help decide when a day is final."""
    inbound = {
        table: read_inbound(spark, input_dir, table)
        for table in lateness.EVENT_TIME_COLUMNS
    }
    return lateness.delivery_lateness(inbound, RawTableCatalog(spark, input_dir))


def _load_and_report(ledger: DeliveryLedger, table: TableSpec) -> DataFrame:
    has_earlier_runs = ledger.verdicts[table].exists
    load(ledger, table)
    outcomes = ledger.decided(table)
    if has_earlier_runs:
        deliveries = read_inbound(ledger.spark, ledger.input_dir, table)
        outcomes = filter_by_keys(outcomes, deliveries, "delivery_id")
    return build_load_report(outcomes, table)

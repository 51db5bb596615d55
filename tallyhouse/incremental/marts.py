"""Incremental updates to the stored exception queue and card mart."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import total, total_amount
from tallyhouse.functions.times import month_of
from tallyhouse.incremental.facts import (
    ARRIVED_ON,
    VERSION_DAY,
    card_versions,
    initialize_card_fact,
)
from tallyhouse.ingest.deliveries import upsert_smbs
from tallyhouse.ingest.ledger import DeliveryLedger
from tallyhouse.operators.joins import diff_by_key, filter_by_keys, union_by_name
from tallyhouse.params import DEFAULT_PARAMS, Params
from tallyhouse.session import checkpoint, scratch_table, run_concurrently
from tallyhouse.sources.schemas import EVENTS, INVOICES, RECONCILIATIONS, SMBS
from tallyhouse.sources.tables import (
    StoredTable,
    collect_partition_names,
    assign_partition,
)
from tallyhouse.warehouse.card_fact import CARD_GRAIN
from tallyhouse.warehouse.card_mart import (
    SEGMENT_KEYS,
    cards_with_dims,
    checkpoint_cards,
    mart_virtual_card_lifecycle,
)
from tallyhouse.warehouse.invoice_fact import INVOICE_GRAIN
from tallyhouse.warehouse.models import Warehouse
from tallyhouse.warehouse.staging import stg_smbs


def sync_queue(
    ledger: DeliveryLedger, queue: StoredTable, params: Params = DEFAULT_PARAMS
) -> None:
    """Re-evaluate every invoice with new rows or a redelivered SMB, and write the differences."""
    warehouse = Warehouse(ledger.spark, ledger.raw, params)
    month = month_of("captured_at")
    run_concurrently(
        ledger.spark,
        partial(ledger.take_in, EVENTS, RECONCILIATIONS),
        partial(
            queue.start_with,
            lambda: assign_partition(warehouse.mart_reconciliation_exceptions, month),
        ),
    )
    last_offsets = queue.notes.get("ledger")
    if last_offsets == ledger.position():
        return

    tables = (INVOICES, EVENTS, RECONCILIATIONS)
    changes = [ledger.news(table, last_offsets) for table in tables]
    changes.append(
        filter_by_keys(
            ledger.records(INVOICES), ledger.news(SMBS, last_offsets), "smb_id"
        )
    )
    affected_ids = scratch_table(
        union_by_name(df.select("invoice_id") for df in changes).dropna().distinct()
    )

    current = {
        table: filter_by_keys(ledger.records(table), affected_ids, "invoice_id")
        for table in tables
    }
    current[SMBS] = upsert_smbs(ledger.raw[SMBS], ledger.loaded(SMBS))
    queue.exchange(
        filter_by_keys(queue.read(), affected_ids, "invoice_id"),
        warehouse.with_raw(current).mart_reconciliation_exceptions,
        INVOICE_GRAIN,
        month,
        ledger=ledger.position(),
    )


def get_queue_changes(queue: StoredTable) -> DataFrame:
    """Return the exceptions that were 'opened', 'closed' or 'retyped' since the initial queue."""
    invoice = F.coalesce("after", "before")
    change_type = (
        F.when(F.isnull("before"), "opened")
        .when(F.isnull("after"), "closed")
        .when(
            F.col("before.exception_type") != F.col("after.exception_type"), "retyped"
        )
    )
    return (
        queue.net_changes(INVOICE_GRAIN)
        .select(
            "invoice_id",
            invoice["smb_id"].alias("smb_id"),
            invoice["invoice_amount"].alias("invoice_amount"),
            F.col("before.exception_type").alias("type_before"),
            F.col("after.exception_type").alias("type_after"),
            change_type.alias("change"),
        )
        .filter(F.isnotnull("change"))
    )


def restate_cards(
    ledger: DeliveryLedger, cards: StoredTable, baseline: StoredTable, mart: StoredTable
) -> None:
    """Overwrite the monthly partitions of the card mart that loaded events have changed.

    A late event can move a card to another month, and a median cannot be updated incrementally.
    ``cards`` is therefore partitioned by month, and the mart's metadata records which state of
    those partitions it reflects. Any partition written since then is recomputed, even if a run
    was interrupted between writing the two tables.
    """
    smbs = stg_smbs(ledger.raw[SMBS])
    month = F.col("issue_month")

    def build_mart(cards_df: DataFrame) -> DataFrame:
        return mart_virtual_card_lifecycle(
            checkpoint_cards(cards_with_dims(cards_df, smbs))
        )

    def initialize_mart() -> None:
        baseline.start_with(lambda: build_mart(cards.read_first()))
        mart.start_with(lambda: assign_partition(baseline.read(), month))

    initialize_card_fact(ledger, cards)
    run_concurrently(
        ledger.spark, initialize_mart, partial(_upsert_loaded_events, ledger, cards)
    )
    if stale_months := cards.changed_parts(mart.notes.get("cards")):
        recomputed = checkpoint(build_mart(cards.read(stale_months)))
        restated_months = collect_partition_names(
            assign_partition(
                diff_by_key(mart.read(stale_months), recomputed, SEGMENT_KEYS), month
            )
        )
        restated_rows = assign_partition(
            recomputed.filter(month.cast("string").isin(restated_months)), month
        )
        mart.put_parts(restated_rows, drop=restated_months, cards=cards.parts)


def build_restatement_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare monthly totals in two versions of the card mart, flagging months with changed rows."""
    versions = {
        "before": before,
        "after": after,
        "changed": diff_by_key(before, after, SEGMENT_KEYS),
    }
    aggregations = dict.fromkeys(
        ("total_vcs", "first_time_successes", "chargebacked_count"), total
    )
    aggregations["gmv_captured"] = total_amount
    version = F.col("edition")
    return (
        union_by_name(
            df.withColumn("edition", F.lit(name)) for name, df in versions.items()
        )
        .groupBy("issue_month")
        .agg(
            *[
                agg_func(F.when(version == side, F.col(metric))).alias(
                    f"{metric}_{side}"
                )
                for metric, agg_func in aggregations.items()
                for side in ("before", "after")
            ],
            F.bool_or(version == "changed").alias("restated"),
        )
    )


def _upsert_loaded_events(ledger: DeliveryLedger, cards: StoredTable) -> None:
    """Upsert all loaded events under one arrival date; a restatement needs no intermediate versions."""
    last_offsets = cards.notes.get("ledger")
    if last_offsets != ledger.position():
        changed_events = ledger.news(EVENTS, last_offsets).withColumn(
            ARRIVED_ON, F.lit(date.max)
        )
        events = ledger.records(EVENTS).withColumn(ARRIVED_ON, F.lit(date.max))
        cards.upsert(
            card_versions(events, changed_events).drop(VERSION_DAY),
            CARD_GRAIN,
            ledger=ledger.position(),
        )

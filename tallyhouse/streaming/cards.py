"""Streaming aggregations over card events. In update mode, each emits the rows that changed.

Spark partially aggregates each micro-batch by key before the shuffle, so a hot card or SMB key adds
only one state row. Rows are partitioned by the month of the card's first event. A late event can
change that month, so the state also tracks the ``months`` of all the card's events: the partitions
that may hold a stale copy of the row.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.cards import (
    card_start,
    card_status,
    is_first_time_success,
    has_mis_scaled_fee,
    is_type,
    lacks_issuance,
    milestone_times,
    is_outside_time_window,
)
from tallyhouse.functions.numbers import coalesce_false
from tallyhouse.functions.times import floor_time, hours_between, month_of
from tallyhouse.operators.joins import filter_by_keys, union_by_name
from tallyhouse.params import DEFAULT_PARAMS, Params
from tallyhouse.session import checkpoint, scratch_table
from tallyhouse.sources.tables import (
    StoredTable,
    collect_partition_names,
    assign_partition,
    build_tombstones,
)
from tallyhouse.warehouse.card_fact import CARD_GRAIN

ALERT_KEYS = ("alert_type", "subject_id")
BURST_KEYS = ("smb_id", "period_start")
DECLINE_KEYS = ("smb_id", "virtual_card_id", "step_start")

# A burst is at least this many declines in one sliding window. A window starts every BURST_SLIDE.
BURST_MIN_DECLINES = 5
BURST_WINDOW = timedelta(hours=1)
BURST_SLIDE = timedelta(minutes=15)


def build_card_lifecycle(events: DataFrame) -> DataFrame:
    """Aggregate staged events into each card's main milestones and status."""
    return (
        events.filter(F.isnotnull("virtual_card_id"))
        .groupBy("virtual_card_id")
        .agg(
            *milestone_times(),
            F.max("event_ts").alias("last_event_at"),
            F.count("*").alias("event_count"),
            _collect_event_months(),
        )
        .select(
            "virtual_card_id",
            card_start().alias("started_at"),
            "captured_at",
            "chargeback_at",
            "last_event_at",
            "event_count",
            hours_between(card_start(), "captured_at").alias("hours_to_capture"),
            card_status().alias("final_status"),
            is_first_time_success().alias("was_first_time_success"),
            "months",
        )
    )


def merge_cards(cards: StoredTable, updates: DataFrame, batch: int) -> None:
    updates = checkpoint(updates)
    tombstones = build_tombstones(
        updates.filter(F.size("months") > 1), CARD_GRAIN, F.col("months")
    )
    cards.upsert(
        union_by_name([_partition_by_first_month(updates), tombstones]),
        CARD_GRAIN,
        batch=batch,
    )


def defect_alerts(events: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Build an alert row with an ``is_open`` flag for every raw event defect and every card."""
    subject_ids = {
        "fee_ratio": F.when(has_mis_scaled_fee(params), F.col("event_id")),
        "time_window": F.when(is_outside_time_window(params), F.col("event_id")),
        "card_issuance": F.col("virtual_card_id"),
    }
    is_open = (F.col("alert_type") != "card_issuance") | coalesce_false(
        lacks_issuance()
    )
    return (
        events.withColumns(subject_ids)
        .unpivot(["event_ts", "event_type"], list(subject_ids), *ALERT_KEYS)
        .filter(F.isnotnull("subject_id"))
        .groupBy(*ALERT_KEYS)
        .agg(
            F.min("event_ts").alias("first_event_ts"),
            F.count("*").alias("events"),
            is_open.alias("is_open"),
            _collect_event_months(),
        )
    )


def merge_alerts(alerts: StoredTable, updates: DataFrame, batch: int) -> None:
    """Upsert open alerts and delete resolved ones. Cards that never had an alert write no rows."""
    updates = checkpoint(updates)
    changes = _partition_by_first_month(updates.filter("is_open").drop("is_open"))
    if alerts.exists:
        tombstones = build_tombstones(updates, ALERT_KEYS, F.col("months"))
        changes = union_by_name(
            [
                changes,
                filter_by_keys(
                    tombstones,
                    alerts.read(collect_partition_names(tombstones)),
                    *ALERT_KEYS,
                ),
            ]
        )
    alerts.upsert(changes, ALERT_KEYS, batch=batch)


def aggregate_card_declines(events: DataFrame) -> DataFrame:
    """Count staged declines per SMB, card and slide interval, collapsing retries into one row."""
    return (
        events.filter(is_type("declined") & F.isnotnull("smb_id"))
        .withColumn("step_start", floor_time("event_ts", BURST_SLIDE))
        .groupBy(*DECLINE_KEYS)
        .agg(
            F.count("*").alias("declines"), F.max("event_ts").alias("last_declined_at")
        )
    )


def decline_bursts(windowed_declines: DataFrame) -> DataFrame:
    """Return the windows in which an SMB has at least ``BURST_MIN_DECLINES`` declines.

    Expects the output of ``aggregate_card_declines``, exploded into sliding windows.
    """
    return (
        windowed_declines.groupBy(*BURST_KEYS)
        .agg(
            F.sum("declines").alias("declines"),
            F.count_distinct("virtual_card_id").alias("cards"),
            F.max("last_declined_at").alias("last_declined_at"),
        )
        .filter(F.col("declines") >= BURST_MIN_DECLINES)
    )


def merge_bursts(
    bursts: StoredTable, declines: StoredTable, updates: DataFrame, batch: int
) -> None:
    """Upsert the changed ``aggregate_card_declines`` rows, then recompute the affected windows.

    If the job stops between the two writes, the retry is safe because the upsert is idempotent.
    """
    updates = scratch_table(assign_partition(updates, month_of("step_start")))
    declines.upsert(updates, DECLINE_KEYS, collect_partition_names(updates))
    affected_windows = _explode_sliding_windows(updates)
    window_start = F.col("period_start")
    window_bounds = affected_windows.select(
        F.explode(F.array(window_start, window_start + BURST_WINDOW)).alias("edge")
    )
    windowed_declines = _explode_sliding_windows(
        declines.read(
            collect_partition_names(assign_partition(window_bounds, month_of("edge")))
        )
    )
    updated_bursts = decline_bursts(
        filter_by_keys(windowed_declines, affected_windows, *BURST_KEYS)
    )
    bursts.upsert(
        assign_partition(updated_bursts, month_of(window_start)),
        BURST_KEYS,
        batch=batch,
    )


def _explode_sliding_windows(declines: DataFrame) -> DataFrame:
    window_starts = [
        F.col("step_start") - offset * BURST_SLIDE
        for offset in range(BURST_WINDOW // BURST_SLIDE)
    ]
    return declines.withColumn("period_start", F.explode(F.array(*window_starts)))


def _collect_event_months() -> Column:
    return F.collect_set(month_of("event_ts")).alias("months")


def _partition_by_first_month(updates: DataFrame) -> DataFrame:
    return assign_partition(updates, F.array_min("months")).drop("months")

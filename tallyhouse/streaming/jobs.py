"""Streaming jobs. Each maintains a table under ``live`` in the output directory and returns it.

When rerun with the same output directory, a job resumes from its checkpoint and reads only new files.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.params import DEFAULT_PARAMS, Params
from tallyhouse.session import resolve_output_dir
from tallyhouse.sources.files import read_raw
from tallyhouse.sources.schemas import EVENTS, RECONCILIATIONS, SMBS, TableSpec
from tallyhouse.sources.tables import StoredTable, open_table
from tallyhouse.streaming import activity, cards, ingest, matching
from tallyhouse.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    merge_stream_into_table,
    read_stream,
)
from tallyhouse.warehouse.staging import (
    stg_payment_events,
    stg_reconciliations,
    stg_smbs,
)


def stream_event_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    params: Params = DEFAULT_PARAMS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Validate and deduplicate delivered events, repair mis-scaled fees and store the new events."""
    output_dir = resolve_output_dir(spark, output_dir)
    events = open_table(spark, output_dir, "live/new_events")
    quarantine = open_table(spark, output_dir, "live/rejected_events")
    raw_events = read_raw(spark, input_dir, EVENTS)
    deliveries = read_stream(
        events, input_dir, EVENTS.inbound_name, EVENTS.inbound_schema, pace
    )
    merge_fn = partial(ingest.merge_deliveries, events, quarantine, raw_events, params)
    return merge_stream_into_table(events, deliveries, merge_fn, pace).drop(
        "received_at"
    )


def stream_card_lifecycle(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update each card's milestones and status from the event stream."""
    table = open_table(spark, output_dir, "live/cards")
    updates = cards.build_card_lifecycle(
        stg_payment_events(_read_raw_stream(table, input_dir, EVENTS, pace))
    )
    return merge_stream_into_table(
        table, updates, partial(cards.merge_cards, table), pace
    )


def stream_hourly_volume(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain hourly counts and amounts of card activity per industry."""
    hourly_volume = open_table(spark, output_dir, "live/hourly_volume")
    merge_fn = partial(
        activity.merge_hours, hourly_volume, stg_smbs(read_raw(spark, input_dir, SMBS))
    )
    events = stg_payment_events(
        _read_raw_stream(hourly_volume, input_dir, EVENTS, pace)
    )
    return merge_stream_into_table(hourly_volume, events, merge_fn, pace)


def stream_defect_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    params: Params = DEFAULT_PARAMS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Raise fee, issuance and time window alerts as events arrive, and delete resolved alerts."""
    alerts = open_table(spark, output_dir, "live/defect_alerts")
    updates = cards.defect_alerts(
        _read_raw_stream(alerts, input_dir, EVENTS, pace), params
    )
    return merge_stream_into_table(
        alerts, updates, partial(cards.merge_alerts, alerts), pace
    )


def stream_reconciliation_match(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    params: Params = DEFAULT_PARAMS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Match captures to reconciliations as both arrive, and flag overdue captures."""
    output_dir = resolve_output_dir(spark, output_dir)
    matches = open_table(spark, output_dir, "live/capture_matches")
    entries = open_table(spark, output_dir, "live/book_entries")
    combined_stream = matching.union_captures_and_reconciliations(
        stg_payment_events(_read_raw_stream(matches, input_dir, EVENTS, pace)),
        stg_reconciliations(
            _read_raw_stream(matches, input_dir, RECONCILIATIONS, pace)
        ),
    )
    merge_fn = partial(matching.merge_matches, matches, entries, params)
    return merge_stream_into_table(matches, combined_stream, merge_fn, pace)


def stream_activity_spells(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    params: Params = DEFAULT_PARAMS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize each SMB's captures into activity spells to track churn and reactivation."""
    spells = open_table(spark, output_dir, "live/activity_spells")
    events = _read_raw_stream(spells, input_dir, EVENTS, pace)
    return merge_stream_into_table(
        spells, events, partial(activity.merge_spells, spells, params), pace
    )


def stream_decline_bursts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Alert on SMBs whose cards are declined many times within an hour."""
    output_dir = resolve_output_dir(spark, output_dir)
    bursts = open_table(spark, output_dir, "live/decline_bursts")
    declines = open_table(spark, output_dir, "live/card_declines")
    updates = cards.aggregate_card_declines(
        stg_payment_events(_read_raw_stream(bursts, input_dir, EVENTS, pace))
    )
    return merge_stream_into_table(
        bursts, updates, partial(cards.merge_bursts, bursts, declines), pace
    )


def _read_raw_stream(
    target_table: StoredTable,
    input_dir: str,
    source_spec: TableSpec,
    pace: TriggerConfig,
) -> DataFrame:
    return read_stream(
        target_table, input_dir, source_spec.name, source_spec.schema, pace
    )

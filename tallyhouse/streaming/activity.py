"""Hourly volume and activity sessions. The output tables also serve as the streaming state."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.cards import ISSUANCE_EVENT_TYPES, is_type, value_if_type
from tallyhouse.functions.numbers import total_amount, total_fee
from tallyhouse.functions.times import day_of, floor_time, month_of
from tallyhouse.operators.joins import filter_by_keys, union_by_name
from tallyhouse.params import DEFAULT_PARAMS, Params
from tallyhouse.session import scratch_table
from tallyhouse.sources.tables import (
    StoredTable,
    collect_partition_names,
    assign_partition,
)
from tallyhouse.warehouse.dimensions import with_smb_attributes

HOURLY_KEYS = ("hour_start", "industry")
SESSION_KEYS = ("smb_id", "first_captured_at")

# Maps each hourly count column to the event types it counts.
HOURLY_COUNTS = {
    "issuances": ISSUANCE_EVENT_TYPES,
    "captures": ("captured",),
    "declines": ("declined",),
    "expiries": ("expired",),
    "chargebacks": ("chargeback",),
}


def hourly_volume(events: DataFrame, smbs: DataFrame) -> DataFrame:
    """Aggregate staged event counts and amounts by clock hour and industry.

    Events are pre-aggregated by SMB and hour, so a high-volume SMB adds few rows to the join.
    """
    hour = floor_time("event_ts", timedelta(hours=1)).alias("hour_start")
    by_smb = events.groupBy("smb_id", hour).agg(
        F.count("*").alias("events"),
        *[
            F.count_if(is_type(*types)).alias(name)
            for name, types in HOURLY_COUNTS.items()
        ],
        total_amount(value_if_type("captured", "amount")).alias("gmv"),
        total_fee(value_if_type("captured", "interchange_fee")).alias("fees"),
    )
    return _sum_hourly_volumes(with_smb_attributes(by_smb, smbs, "industry"))


def merge_hours(
    hours: StoredTable, smbs: DataFrame, events: DataFrame, batch: int
) -> None:
    """Add a micro-batch to the stored hourly totals, rewriting only affected month partitions."""
    month = month_of("hour_start")
    volume = assign_partition(hourly_volume(events, smbs), month)
    if hours.exists:
        batch_volume = scratch_table(volume)
        volume = assign_partition(
            _sum_hourly_volumes(
                union_by_name(
                    [batch_volume, hours.read(collect_partition_names(batch_volume))]
                )
            ),
            month,
        )
    hours.put_parts(volume, batch=batch)


def _sum_hourly_volumes(volumes: DataFrame) -> DataFrame:
    return volumes.groupBy(*HOURLY_KEYS).agg(
        *[F.sum(name).alias(name) for name in ("events", *HOURLY_COUNTS)],
        total_amount("gmv").alias("gmv"),
        total_fee("fees").alias("fees"),
    )


def build_daily_sessions(events: DataFrame) -> DataFrame:
    """Aggregate raw captures into one session per SMB and day. Intraday gaps never end a session."""
    return (
        events.filter(is_type("captured") & F.isnotnull("smb_id"))
        .groupBy("smb_id", day_of("event_ts").alias("day"))
        .agg(
            F.min("event_ts").alias("first_captured_at"),
            F.max("event_ts").alias("last_captured_at"),
            F.count("*").alias("captures"),
            total_amount("amount").alias("gmv"),
        )
        .drop("day")
    )


def merge_sessions(spells: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Merge each SMB's sessions that overlap or are at most ``params.idle_days`` apart.

    Sessions are pre-aggregated by day, so rows per SMB are bounded by the date range rather than
    by event volume.
    """
    smb_window = Window.partitionBy("smb_id").orderBy("first_captured_at")
    preceding_window = smb_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_end = F.max("last_captured_at").over(preceding_window)
    is_new_session = F.col("first_captured_at") > previous_end + timedelta(
        days=params.idle_days
    )
    return (
        spells.withColumn("after_gap", is_new_session)
        .withColumn("gaps", F.count_if("after_gap").over(smb_window))
        .groupBy("smb_id", "gaps")
        .agg(
            F.min("first_captured_at").alias("first_captured_at"),
            F.max("last_captured_at").alias("last_captured_at"),
            F.sum("captures").alias("captures"),
            total_amount("gmv").alias("gmv"),
        )
        .drop("gaps")
    )


def merge_spells(
    spells: StoredTable, params: Params, events: DataFrame, batch: int
) -> None:
    """Merge a micro-batch's captures into the stored sessions. A late capture may bridge two.

    Sessions are partitioned by end month, so partitions too old to be affected are not read.
    """
    daily_sessions = build_daily_sessions(events)
    end_month = month_of("last_captured_at")
    if not spells.exists:
        spells.replace(
            assign_partition(merge_sessions(daily_sessions, params), end_month),
            batch=batch,
        )
        return
    daily_sessions = scratch_table(daily_sessions)
    lookback_month = month_of(
        F.col("first_captured_at") - timedelta(days=params.idle_days)
    )
    min_partition = min(
        collect_partition_names(assign_partition(daily_sessions, lookback_month)),
        default=None,
    )
    recent_sessions = spells.read(
        name for name in spells.parts if min_partition and name >= min_partition
    )
    existing_sessions = filter_by_keys(recent_sessions, daily_sessions, "smb_id")
    spells.exchange(
        existing_sessions,
        merge_sessions(union_by_name([existing_sessions, daily_sessions]), params),
        SESSION_KEYS,
        end_month,
        batch=batch,
    )

"""Validate and deduplicate the stream of delivered events into a table of new events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import day_of
from tallyhouse.ingest.deliveries import ARRIVAL_ORDER
from tallyhouse.ingest.validation import rejection_reason, build_column_casts
from tallyhouse.operators.joins import union_by_name
from tallyhouse.params import DEFAULT_PARAMS, Params
from tallyhouse.quality.repairs import repair_fee_scale
from tallyhouse.session import scratch_table
from tallyhouse.sources.schemas import EVENTS
from tallyhouse.sources.tables import StoredTable, assign_partition, build_tombstones


def new_events(
    valid_deliveries: DataFrame, raw_events: DataFrame, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Return the earliest valid delivery of each event not in the raw table, with its fee repaired.

    Foreign keys are not checked, because an event may arrive before its invoice.
    """
    delivery = F.struct(*ARRIVAL_ORDER, *EVENTS.columns[1:])
    existing_events = raw_events.join(
        valid_deliveries.select("event_id").distinct(), "event_id", "left_semi"
    )
    new_events = (
        valid_deliveries.groupBy("event_id")
        .agg(F.min(delivery).alias("delivery"))
        .join(existing_events, "event_id", "left_anti")
        .select("event_id", "delivery.*")
        .withColumns(build_column_casts(EVENTS))
    )
    return repair_fee_scale(new_events, params).select(
        *EVENTS.columns, *ARRIVAL_ORDER, F.col("was_repaired").alias("fee_repaired")
    )


def merge_deliveries(
    events: StoredTable,
    quarantine: StoredTable,
    raw_events: DataFrame,
    params: Params,
    deliveries: DataFrame,
    batch: int,
) -> None:
    """Quarantine a micro-batch's invalid deliveries and upsert its new events.

    Both tables are partitioned by arrival date. A stored event is replaced by a delivery that was
    received earlier but reached the stream later. Duplicates can be in any partition, so the ID
    columns of the stored and raw events are scanned in full; only changed partitions are written.
    """
    validated = scratch_table(deliveries.withColumn("reason", rejection_reason(EVENTS)))
    arrival_date = day_of("received_at")
    quarantine.upsert(
        assign_partition(validated.dropna(subset="reason").distinct(), arrival_date),
        ["delivery_id"],
    )
    changes = assign_partition(
        new_events(validated.filter(F.isnull("reason")), raw_events, params),
        arrival_date,
    )
    if events.exists:
        existing_events = events.read().join(
            validated.select("event_id").distinct(), "event_id", "left_semi"
        )
        existing_arrivals = existing_events.select(
            "event_id", F.struct(*ARRIVAL_ORDER).alias("held")
        )
        is_new_or_earlier = F.isnull("held") | (
            F.struct(*ARRIVAL_ORDER) < F.col("held")
        )
        upserts = scratch_table(
            changes.join(existing_arrivals, "event_id", "left").filter(
                is_new_or_earlier
            )
        )
        previous_partitions = F.array(day_of("held.received_at"))
        tombstones = build_tombstones(
            upserts.dropna(subset="held"), ["event_id"], previous_partitions
        )
        changes = union_by_name([upserts.drop("held"), tombstones])
    events.upsert(changes, ["event_id"], batch=batch)

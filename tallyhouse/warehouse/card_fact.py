"""Card fact table: one row per virtual card, from staged events. Null IDs are grouped as one card."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.cards import (
    card_start,
    card_status,
    is_first_time_success,
    is_type,
    milestone_times,
    value_if_type,
)
from tallyhouse.functions.times import hours_between
from tallyhouse.operators.grouping import aggregate_by_hashed_key
from tallyhouse.operators.joins import flag_listed

CARD_GRAIN = ("virtual_card_id",)


def card_milestones(events: DataFrame, grain: Sequence[str] = CARD_GRAIN) -> DataFrame:
    """Return each card's first timestamp per milestone, with its invoice, SMB, amounts and reasons.

    Conflicting values are resolved with min or max, so the result does not depend on row order.
    Pre-aggregated input must have an ``event_count`` column with the number of events per row.
    """
    event_count = (
        F.sum("event_count") if "event_count" in events.columns else F.count("*")
    )
    amounts = [
        _max_for_event_type(event_type, "amount")
        for event_type in ("captured", "vc_issued", "reissued")
    ]
    return aggregate_by_hashed_key(
        events,
        grain,
        F.min("invoice_id").alias("invoice_id"),
        F.min("smb_id").alias("smb_id"),
        *milestone_times(),
        F.coalesce(*amounts).alias("amount"),
        _max_for_event_type("captured", "interchange_fee").alias("interchange_fee"),
        _max_for_event_type("declined", "decline_reason").alias("decline_reason"),
        _max_for_event_type("chargeback", "chargeback_reason").alias(
            "chargeback_reason"
        ),
        event_count.alias("event_count"),
    )


def preaggregate_events(
    events: DataFrame, grain: Sequence[str] = CARD_GRAIN
) -> DataFrame:
    """Aggregate to one row per card and event type, preserving the ``card_milestones`` result."""
    min_columns = ("invoice_id", "smb_id", "event_ts")
    max_columns = ("amount", "interchange_fee", "decline_reason", "chargeback_reason")
    return aggregate_by_hashed_key(
        events,
        [*grain, "event_type"],
        *[F.min(name).alias(name) for name in min_columns],
        *[F.max(name).alias(name) for name in max_columns],
        F.count("*").alias("event_count"),
    )


def reissued_invoices(events: DataFrame) -> DataFrame:
    """Return the distinct IDs of invoices for which a replacement card was issued."""
    return events.filter(is_type("reissued")).select("invoice_id").dropna().distinct()


def fct_payment_lifecycle(
    events: DataFrame,
    flag_fn: Callable[[DataFrame, DataFrame, str, str], DataFrame] = flag_listed,
) -> DataFrame:
    """Build one row per card with its milestones, durations and final status.

    ``flag_fn`` is the join function used to flag the cards of reissued invoices.
    """
    return with_lifecycle(
        flag_fn(
            card_milestones(events), reissued_invoices(events), "invoice_id", "replaced"
        ),
        invoice_had_reissue=F.col("replaced"),
    ).drop("replaced")


def with_lifecycle(milestones: DataFrame, invoice_had_reissue: Column) -> DataFrame:
    """Add the fact table's derived columns to the output of ``card_milestones``."""
    start = card_start()
    end = F.coalesce("captured_at", "expired_at", "declined_at")
    return milestones.withColumns(
        {
            "is_reissued_vc": F.isnotnull("reissued_at"),
            "invoice_had_reissue": invoice_had_reissue,
            "hours_to_capture": hours_between(start, "captured_at"),
            "vc_lifetime_hours": hours_between(start, end),
            "final_status": card_status(),
            "was_first_time_success": is_first_time_success(),
            "is_orphan_vc": start.isNull(),
        }
    )


def _max_for_event_type(event_type: str, column: str) -> Column:
    return F.max(value_if_type(event_type, column))

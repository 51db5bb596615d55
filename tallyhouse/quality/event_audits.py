"""Audits of staged events for defects that table constraints cannot prevent."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.cards import ISSUANCE_EVENT_TYPES, is_type
from tallyhouse.functions.numbers import coalesce_false
from tallyhouse.functions.times import MICROS_PER_SECOND, micros_between
from tallyhouse.operators.grouping import aggregate_by_hashed_key
from tallyhouse.operators.joins import flag_listed, lookup
from tallyhouse.operators.ordering import order_rows, previous_row, running_max
from tallyhouse.session import scratch_table, run_concurrently

# Sort order for events with the same timestamp. Unlisted types sort last.
TIE_BREAK_ORDER = (
    "vc_issued",
    "reissued",
    "authorized",
    "declined",
    "expired",
    "captured",
    "chargeback",
)

# Valid immediate predecessors of each event type. An issuance is only valid as a card's first event.
ALLOWED_PREDECESSORS = {
    "authorized": ISSUANCE_EVENT_TYPES,
    "declined": ISSUANCE_EVENT_TYPES,
    "expired": ISSUANCE_EVENT_TYPES,
    "captured": ("authorized",),
    "chargeback": ("captured",),
}

DUPLICATE_WINDOW = timedelta(seconds=120)


def event_sequence_violations(events: DataFrame) -> DataFrame:
    """Return events that are not a valid transition from the previous event on the same card."""
    tie_rank = F.array_position(
        F.array(*map(F.lit, TIE_BREAK_ORDER), "event_type"), F.col("event_type")
    )
    card_events = (
        events.select("event_id", "virtual_card_id", "event_ts", "event_type")
        .dropna(subset=["virtual_card_id", "event_type"])
        .withColumn("tie_rank", tie_rank)
    )
    is_valid = is_type(*ISSUANCE_EVENT_TYPES) & F.isnull("before")
    for event_type, predecessors in ALLOWED_PREDECESSORS.items():
        is_valid |= is_type(event_type) & F.col("before.event_type").isin(*predecessors)
    return (
        order_rows(
            card_events, ["event_ts", "tie_rank", "event_id"], keys=["virtual_card_id"]
        )
        .with_running(before=previous_row("event_type", "event_id"))
        .rows()
        .filter(~coalesce_false(is_valid))
        .select(
            "event_id",
            "virtual_card_id",
            "event_ts",
            "event_type",
            F.col("before.event_type").alias("previous_type"),
            F.col("before.event_id").alias("previous_event_id"),
        )
    )


def repeated_events(
    events: DataFrame, max_gap: timedelta = DUPLICATE_WINDOW
) -> DataFrame:
    """Return duplicate events logged under a new id, each with the original event of its chain.

    A duplicate has the same card, type and amount as an event at most ``max_gap`` earlier, which
    may itself be a duplicate.
    """
    match_keys = ["virtual_card_id", "event_type", "amount"]
    card_events = events.filter(F.isnotnull("virtual_card_id")).select(
        *match_keys, "event_ts", "event_id", "interchange_fee"
    )
    is_duplicate = coalesce_false(
        F.col("event_ts") <= F.col("before.event_ts") + max_gap
    )
    delay_seconds = micros_between("original.event_ts", "event_ts") / MICROS_PER_SECOND
    return (
        order_rows(card_events, ["event_ts", "event_id"], keys=match_keys)
        .with_running(before=previous_row("event_ts"))
        .with_running(
            original=running_max(
                F.when(~is_duplicate, F.struct("event_ts", "event_id"))
            )
        )
        .rows()
        .filter(is_duplicate)
        .select(
            "event_id",
            F.col("original.event_id").alias("original_event_id"),
            "virtual_card_id",
            "event_type",
            delay_seconds.alias("seconds_after_original"),
            "interchange_fee",
        )
    )


def event_invoice_mismatches(
    events: DataFrame, invoices: DataFrame, smbs: DataFrame
) -> DataFrame:
    """Return one row per inconsistency between an event and its invoice, SMB or card.

    Unknown SMBs and shared cards are materialized first. When they are rare, as expected, Spark
    broadcasts both tables and shuffles the events only for the invoice join.
    """
    unknown_smbs = events.select("smb_id").distinct().join(smbs, "smb_id", "left_anti")
    is_shared = (F.min("invoice_id") != F.max("invoice_id")).alias("is_shared")
    shared_cards = aggregate_by_hashed_key(
        events, ["virtual_card_id"], is_shared
    ).filter("is_shared")
    unknown_smbs, shared_cards = run_concurrently(
        events.sparkSession,
        *[partial(scratch_table, df) for df in (unknown_smbs, shared_cards)]
    )
    invoice_lookup = invoices.select(
        "invoice_id", "invoice_sent_at", F.col("smb_id").alias("sender")
    )
    enriched = lookup(events, invoice_lookup, "invoice_id")
    enriched = flag_listed(enriched, unknown_smbs, "smb_id", "smb_is_unknown")
    enriched = flag_listed(enriched, shared_cards, "virtual_card_id", "shares_card")
    conditions = {
        "no_card": F.isnull("virtual_card_id"),
        "no_invoice": F.isnull("invoice_sent_at"),
        "no_smb": F.isnull("smb_id") | F.col("smb_is_unknown"),
        "other_smb": F.col("smb_id") != F.col("sender"),
        "before_invoice": F.col("event_ts") < F.col("invoice_sent_at"),
        "shared_card": F.col("shares_card"),
    }
    problem = F.explode(
        F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    )
    return enriched.select(
        "event_id", problem.alias("problem"), "invoice_id", "smb_id", "virtual_card_id"
    ).filter(F.isnotnull("problem"))

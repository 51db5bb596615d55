"""Repairs for the raw tables, and an audit of what they would change.

Each repair returns a new DataFrame without modifying its input. Event types are matched exactly.
"""

import re
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.cards import (
    corrected_fee,
    exceeds_fee_limit,
    has_mis_scaled_fee,
    is_type,
    lacks_issuance,
    rescale_fee,
)
from tallyhouse.functions.numbers import (
    coalesce_false,
    coalesce_zero,
    safe_divide,
    rounded_percent,
    total_fee,
)
from tallyhouse.operators.joins import lookup, combine_summaries, union_by_name
from tallyhouse.operators.ordering import order_rows, row_number
from tallyhouse.params import DEFAULT_PARAMS, Params
from tallyhouse.quality.checks import CARD_ID, find_orphan_cards
from tallyhouse.session import checkpoint, scratch_table
from tallyhouse.sources.schemas import EVENTS

SYNTHETIC_ID_DIGITS = 6


def repair_fee_scale(events: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Scale each mis-scaled fee down once, and flag it in ``was_repaired``."""
    was_repaired = coalesce_false(has_mis_scaled_fee(params))
    return events.withColumns(
        {"interchange_fee": corrected_fee(params), "was_repaired": was_repaired}
    )


def repair_fees_until_clean(
    events: DataFrame, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Scale each mis-scaled fee down until it is within the limit. Add ``fee_before`` and ``rounds``.

    This takes a single pass. Fees have fixed precision, so a bounded number of divisions reduces
    any fee to zero, which always passes; each row takes the first candidate that passes.
    """
    precision = EVENTS.schema["interchange_fee"].dataType.precision
    fee, candidates = F.col("interchange_fee"), []
    while params.fee_scale_error ** len(candidates) <= 10 ** (precision + 1):
        fee = rescale_fee(fee, params)
        candidate = _fee_candidate(fee, len(candidates) + 1)
        candidates.append(F.when(~exceeds_fee_limit(fee, params), candidate))
    selected_candidate = F.when(
        has_mis_scaled_fee(params), F.coalesce(*candidates)
    ).otherwise(_fee_candidate(F.col("interchange_fee"), 0))
    output_cols = {
        "fee_before": F.col("interchange_fee"),
        "interchange_fee": F.col("settled.fee"),
        "rounds": F.col("settled.rounds"),
    }
    return (
        events.withColumn("settled", selected_candidate)
        .withColumns(output_cols)
        .drop("settled")
    )


def _fee_candidate(fee: Column, rounds: int) -> Column:
    return F.struct(fee.alias("fee"), F.lit(rounds).alias("rounds"))


def get_first_orphan_events(events: DataFrame) -> DataFrame:
    """Return the earliest event of each card with no issuance, as a checkpointed DataFrame.

    A hash aggregation over two columns finds the few orphan cards, so only their events are sorted.
    Events with a null card id cannot be attributed to a card, so they get no synthetic issuance.
    """
    orphan_ids = scratch_table(find_orphan_cards(events).select(CARD_ID))
    first_event = F.min(
        F.struct("event_ts", "event_id", "invoice_id", "smb_id", "amount")
    ).alias("first")
    orphan_events = lookup(events, orphan_ids, CARD_ID, how="semi")
    return checkpoint(
        orphan_events.groupBy(CARD_ID).agg(first_event).select(CARD_ID, "first.*")
    )


def build_synthetic_issuances(
    orphans: DataFrame, events: DataFrame, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Build a 'vc_issued' event timestamped shortly before each ``get_first_orphan_events`` row.

    Ids are prefixed so auditors can distinguish synthetic events from logged ones. Numbering
    continues from the highest synthetic id in ``events``, so later repairs never reuse an id.
    """
    prefix = params.substitute_id_prefix
    existing_seq = F.regexp_extract("event_id", rf"\A{re.escape(prefix)}([0-9]+)\z", 1)
    max_seq = events.filter(F.col("event_id").startswith(prefix)).agg(
        coalesce_zero(F.max(existing_seq.try_cast("decimal(38,0)")))
    )
    new_seq = (max_seq.scalar() + F.col("position")).cast("string")
    padded_seq = F.lpad(
        "number", F.greatest(F.length("number"), F.lit(SYNTHETIC_ID_DIGITS)), "0"
    )
    issuance_cols = {
        "event_id": F.concat(F.lit(prefix), padded_seq),
        "event_type": F.lit("vc_issued"),
        "event_ts": F.col("event_ts")
        - timedelta(minutes=params.substitute_lead_minutes),
    }
    numbered = (
        order_rows(orphans, ["virtual_card_id"])
        .with_running(position=row_number())
        .rows()
    )
    return (
        numbered.withColumn("number", new_seq)
        .withColumns(issuance_cols)
        .to(EVENTS.schema)
    )


def repair_orphan_cards(
    events: DataFrame, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Return all events plus a synthetic event for each missing issuance."""
    return union_by_name(
        [
            events,
            build_synthetic_issuances(get_first_orphan_events(events), events, params),
        ]
    )


def get_last_captures(events: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Return ``fees``, ``idle_from`` and ``went_idle`` for each ``smb_id`` with captures.

    The ``cutoff`` is the latest capture across all SMBs rather than a reporting date, so that a
    pause in ingestion does not make every SMB look idle.
    """
    captures = events.filter(is_type("captured"))
    idle_from = F.max("event_ts") + timedelta(days=params.idle_days)
    return (
        captures.groupBy("smb_id")
        .agg(idle_from.alias("idle_from"), total_fee("interchange_fee").alias("fees"))
        .withColumn("cutoff", captures.agg(F.max("event_ts")).scalar())
        .withColumn("went_idle", F.col("idle_from") < F.col("cutoff"))
    )


def backfill_churn(
    smbs: DataFrame, events: DataFrame, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Set ``churned_at`` on activated SMBs that have gone idle, and flag them in ``was_marked``.

    SMBs with no captures are not marked, and existing churn dates are never cleared.
    """
    is_churned = F.isnotnull("activated_at") & coalesce_false("went_idle")
    churned_at = F.when(is_churned, F.col("idle_from")).otherwise(F.col("churned_at"))
    return (
        smbs.join(get_last_captures(events, params), "smb_id", "left")
        .withColumns({"churned_at": churned_at, "was_marked": is_churned})
        .select(*smbs.columns, "was_marked")
    )


def repair_audit(events: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Return one row of capture, card and defect counts, with total fees before and after repair."""
    fee_summary = events.filter(is_type("captured")).agg(
        F.count("*").alias("captures"),
        F.count_if(has_mis_scaled_fee(params)).alias("bad_fees"),
        total_fee("interchange_fee").alias("fees_before"),
        total_fee(corrected_fee(params)).alias("fees_after"),
    )
    card_summary = (
        events.groupBy("virtual_card_id")
        .agg(lacks_issuance().alias("is_orphan"))
        .agg(F.count("*").alias("cards"), F.count_if("is_orphan").alias("orphan_cards"))
    )
    return combine_summaries(fee_summary, card_summary)


def defect_impact(events: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Extend ``repair_audit`` with defect percentages and the revenue overstatement factor."""
    return repair_audit(events, params).select(
        "captures",
        "bad_fees",
        rounded_percent(F.col("bad_fees"), F.col("captures")).alias("bad_fee_pct"),
        "cards",
        "orphan_cards",
        rounded_percent(F.col("orphan_cards"), F.col("cards")).alias("orphan_pct"),
        "fees_before",
        "fees_after",
        safe_divide(F.col("fees_before"), F.col("fees_after")).alias("overstatement"),
    )

"""Propose matching invoices for ledger entries that are not linked to one.

Joining each entry to every matching capture would be quadratic, especially for common amounts.
Instead, time is bucketed into blocks the length of the maximum delay, so a capture can only match
entries in its own block (from the capture time on) and in the next (until the maximum delay). All
captures with the same amount then reduce to two time bounds per block. Each entry first finds its
nearest matching amounts, then one ordered pass over the captures with those amounts selects the
latest capture and counts the candidate invoices.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.cards import is_type
from tallyhouse.functions.numbers import coalesce_false, coalesce_zero
from tallyhouse.functions.times import (
    MICROS_PER_HOUR,
    timestamp_ntz_lit,
    micros_between,
)
from tallyhouse.operators.joins import lookup, union_by_name
from tallyhouse.operators.ordering import order_rows, running_min, running_sum
from tallyhouse.params import DEFAULT_PARAMS, Params
from tallyhouse.session import scratch_table, run_concurrently

# Initial radius of the nearest-amount search in cents, and its multiplier on each iteration.
TOLERANCE_GROWTH_FACTOR = 32
MAX_CENTS = 10**12

# Groups entries by time block and nearest amounts below and above. Either amount may be null.
MATCH_GROUP_KEYS = ("block", "below", "above")


def match_unlinked_receipts(
    entries: DataFrame,
    invoices: DataFrame,
    events: DataFrame,
    params: Params = DEFAULT_PARAMS,
) -> DataFrame:
    """Match each entry without a known invoice to the best capture of an unreconciled invoice.

    A capture is a candidate if the entry follows it within ``slow_hours`` and is within
    ``partial_tolerance`` of its amount. Candidates rank by nearest amount, shortest delay, lowest id.
    """
    max_delay_micros = params.slow_hours * MICROS_PER_HOUR
    unlinked_entries = lookup(
        entries, invoices.select("invoice_id"), "invoice_id", how="anti"
    ).select(
        "reconciliation_id",
        _to_cents("amount_received").alias("received"),
        *_time_block_columns("reconciled_at", max_delay_micros),
    )
    unreconciled_invoices = invoices.join(
        entries.select("invoice_id").distinct(), "invoice_id", "left_anti"
    )
    captures = lookup(
        events.filter(is_type("captured") & (F.col("amount") > 0)),
        unreconciled_invoices.select("invoice_id"),
        "invoice_id",
        how="semi",
    ).select(
        "event_id",
        "invoice_id",
        _to_cents("amount").alias("cents"),
        *_time_block_columns("event_ts", max_delay_micros),
    )
    unlinked_entries, block_captures = run_concurrently(
        entries.sparkSession,
        lambda: scratch_table(unlinked_entries),
        lambda: scratch_table(_explode_to_adjacent_blocks(captures, max_delay_micros)),
    )
    matches = scratch_table(
        _propose_matches(
            _find_nearest_amounts(unlinked_entries, block_captures, params),
            block_captures,
        )
    )
    invoice_match_counts = matches.groupBy("invoice_id").agg(
        F.count("*").alias("claims")
    )
    match_status = (
        F.when(F.isnull("event_id"), "no_candidate")
        .when(F.col("claims") > 1, "contested")
        .when(F.col("candidates") > 1, "ambiguous")
        .otherwise("unique")
    )
    amount_delta = (F.col("received") - F.col("cents")).cast("decimal(15,0)") / 100
    matches_with_counts = lookup(matches, invoice_match_counts, "invoice_id")
    return unlinked_entries.join(
        matches_with_counts, "reconciliation_id", "left"
    ).select(
        "reconciliation_id",
        coalesce_zero("candidates").alias("candidates"),
        F.col("invoice_id").alias("proposed_invoice_id"),
        "event_id",
        amount_delta.cast("decimal(13,2)").alias("amount_delta"),
        match_status.alias("verdict"),
    )


def _to_cents(amount_col: str) -> Column:
    return (F.col(amount_col) * 100).cast("long")


def _time_block_columns(timestamp_col: str, max_delay_micros: int) -> list[Column]:
    micros = micros_between(timestamp_ntz_lit(date.min), timestamp_col)
    return [
        micros.alias("at"),
        F.call_function("div", micros, F.lit(max_delay_micros + 1)).alias("block"),
    ]


def _explode_to_adjacent_blocks(
    captures: DataFrame, max_delay_micros: int
) -> DataFrame:
    current_block = F.struct(
        "block", F.col("at").alias("from"), F.lit(None).cast("long").alias("until")
    )
    next_block = F.struct(
        (F.col("block") + 1).alias("block"),
        F.lit(None).cast("long").alias("from"),
        (F.col("at") + max_delay_micros).alias("until"),
    )
    return captures.select(
        *captures.drop("block").columns, F.inline(F.array(current_block, next_block))
    )


def _coverage_bounds() -> list[Column]:
    """Return aggregates bounding when captures match in a block: up to ``until`` and from ``from`` on."""
    return [F.max("until").alias("until"), F.min("from").alias("from")]


def _find_nearest_amounts(
    entries: DataFrame, block_captures: DataFrame, params: Params
) -> DataFrame:
    """Assign ``MATCH_GROUP_KEYS`` to entries with a match, widening the search only for unmatched ones."""
    amount_bounds = block_captures.groupBy("block", "cents").agg(*_coverage_bounds())
    cents = F.col("cents")
    received = F.col("received")
    entry_time = F.col("at")
    distance = F.abs(cents - received)
    tolerance = F.lit(params.partial_tolerance)
    is_match = ((entry_time <= F.col("until")) | (entry_time >= F.col("from"))) & (
        distance <= cents * tolerance
    )
    matched_dfs = []
    pending = entries.dropna().filter(received >= 0)
    radius = TOLERANCE_GROWTH_FACTOR
    while True:
        bucket = F.floor(received / radius)
        nearest = scratch_table(
            pending.withColumn("cell", F.explode(F.sequence(bucket - 1, bucket + 1)))
            .transform(
                lookup,
                amount_bounds.withColumn("cell", F.floor(cents / radius)),
                "block",
                "cell",
            )
            .withColumn("cents", F.when(is_match & (distance <= radius), cents))
            .groupBy(*entries.columns)
            .agg(
                F.max(F.when(cents <= received, cents)).alias("below"),
                F.min(F.when(cents > received, cents)).alias("above"),
                F.min(distance).alias("distance"),
            )
        )
        matched_dfs.append(nearest.dropna(subset="distance"))
        can_match_beyond_radius = (received + radius) * tolerance > radius
        pending = nearest.filter(F.isnull("distance") & can_match_beyond_radius).select(
            entries.columns
        )
        if radius > MAX_CENTS or pending.isEmpty():
            break
        radius *= TOLERANCE_GROWTH_FACTOR
    is_nearest = {
        name: F.abs(F.col(name) - received) == F.col("distance")
        for name in MATCH_GROUP_KEYS[1:]
    }
    return union_by_name(matched_dfs).withColumns(
        {c: F.when(cond, F.col(c)) for c, cond in is_nearest.items()}
    )


def _propose_matches(entries: DataFrame, block_captures: DataFrame) -> DataFrame:
    """Return the latest capture in each entry's match group and the candidate invoice count at that time."""
    exploded_amount = F.explode(F.array("below", "above"))
    match_groups = (
        entries.select(*MATCH_GROUP_KEYS)
        .distinct()
        .withColumn("cents", exploded_amount)
    )
    candidate_captures = lookup(
        block_captures, match_groups, "block", "cents", how="inner"
    )
    valid_until = F.col("until")
    valid_from = F.col("from")
    has_gap = ~coalesce_false(valid_from <= valid_until)

    def build_boundary(condition: Column, event_time: Column, delta: int) -> Column:
        return F.when(
            condition,
            F.struct(event_time.cast("long").alias("at"), F.lit(delta).alias("step")),
        )

    boundaries = F.array(
        build_boundary(valid_until.isNotNull(), F.lit(0), 1),
        build_boundary(valid_until.isNotNull() & has_gap, valid_until + 1, -1),
        build_boundary(valid_from.isNotNull() & has_gap, valid_from, 1),
    )
    invoice_bounds = candidate_captures.groupBy(*MATCH_GROUP_KEYS, "invoice_id").agg(
        *_coverage_bounds()
    )
    capture = F.struct((-F.col("at")).alias("age"), "event_id", "invoice_id", "cents")
    timeline = union_by_name(
        [
            entries.select(*MATCH_GROUP_KEYS, "at", "reconciliation_id"),
            invoice_bounds.select(
                *MATCH_GROUP_KEYS, "invoice_id", F.inline(F.array_compact(boundaries))
            ),
            candidate_captures.select(
                *MATCH_GROUP_KEYS, "at", "event_id", capture.alias("capture")
            ),
        ]
    )
    # Nulls sort first, so an entry's running aggregates include captures and boundaries at the same time.
    sort_keys = ["at", "reconciliation_id", "event_id", "invoice_id"]
    return (
        order_rows(scratch_table(timeline), sort_keys, MATCH_GROUP_KEYS)
        .with_running(
            candidates=running_sum(F.col("step")), best=running_min(F.col("capture"))
        )
        .rows()
        .dropna(subset="reconciliation_id")
        .select(
            "reconciliation_id",
            "candidates",
            "best.event_id",
            "best.invoice_id",
            "best.cents",
        )
    )

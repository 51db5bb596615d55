"""Invoice fact table: one row per invoice, built from staged invoices, events and reconciliations.

Events and reconciliations are aggregated to one row per invoice before they are joined, so all join
keys are unique and an invoice with a very large number of events only affects the aggregation cost.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.cards import first_event_time, is_type, value_if_type
from tallyhouse.functions.numbers import FEE_TOTAL_TYPE, coalesce_false, coalesce_zero
from tallyhouse.functions.times import day_of, days_between, month_of
from tallyhouse.params import DEFAULT_PARAMS, Params

INVOICE_GRAIN = ("invoice_id",)

# Maps each flag column to the event type that sets it.
FLAG_EVENT_TYPES = {
    "was_captured": "captured",
    "was_chargebacked": "chargeback",
    "had_expiry": "expired",
    "had_reissue": "reissued",
}

RECONCILIATION_COLUMNS = (
    "amount_received",
    "reconciliation_status",
    "reconciled_at",
    "source_system",
)


def invoice_outcomes(
    events: DataFrame, grain: Sequence[str] = INVOICE_GRAIN
) -> DataFrame:
    """Aggregate payment events per invoice, across all of its cards."""
    return events.groupBy(*grain).agg(
        *[
            coalesce_false(F.bool_or(is_type(event_type))).alias(flag)
            for flag, event_type in FLAG_EVENT_TYPES.items()
        ],
        F.count_distinct("virtual_card_id").alias("vc_count"),
        first_event_time("vc_issued").alias("first_issued_at"),
        first_event_time("captured").alias("first_captured_at"),
        F.sum(value_if_type("captured", "interchange_fee")).alias(
            "total_interchange_fee"
        ),
    )


def combine_outcomes(partial_outcomes: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Merge partial ``invoice_outcomes`` aggregates. Each card must be counted in only one of them."""
    return partial_outcomes.groupBy(*grain).agg(
        *[F.bool_or(flag).alias(flag) for flag in FLAG_EVENT_TYPES],
        F.sum("vc_count").alias("vc_count"),
        *[
            F.min(column).alias(column)
            for column in ("first_issued_at", "first_captured_at")
        ],
        F.sum("total_interchange_fee")
        .cast(FEE_TOTAL_TYPE)
        .alias("total_interchange_fee"),
    )


def invoice_reconciliation(
    reconciliations: DataFrame, grain: Sequence[str] = INVOICE_GRAIN
) -> DataFrame:
    """Aggregate reconciliation records to one row per invoice.

    Each column's maximum is taken independently, so a row may mix values from different records.
    This keeps the most severe status: 'unmatched' sorts after 'partial', which sorts after 'matched'.
    """
    return reconciliations.groupBy(*grain).agg(
        *[F.max(name).alias(name) for name in RECONCILIATION_COLUMNS]
    )


def fct_invoices(
    invoices: DataFrame,
    events: DataFrame,
    reconciliations: DataFrame,
    params: Params = DEFAULT_PARAMS,
) -> DataFrame:
    """Return every invoice with its milestones, fees, reconciliation details and outcome."""
    outcomes = invoice_outcomes(events)
    reconciliation_summary = invoice_reconciliation(reconciliations)
    return assemble_fact(invoices, outcomes, reconciliation_summary, params)


def assemble_fact(
    invoices: DataFrame,
    outcomes: DataFrame,
    reconciliation_summary: DataFrame,
    params: Params = DEFAULT_PARAMS,
    grain: Sequence[str] = INVOICE_GRAIN,
) -> DataFrame:
    """Left-join invoices to their event and reconciliation aggregates.

    Adding columns to ``grain`` builds several versions of an invoice at once.
    There is no failure outcome: an invoice whose cards were declined or expired is 'in_flight'.
    """
    sent_date = day_of("invoice_sent_at")
    invoice_date = F.when(
        sent_date.between(params.calendar_start, params.calendar_end), sent_date
    )
    outcome = (
        F.when(F.col("was_chargebacked"), "chargebacked")
        .when(F.col("was_captured"), "captured")
        .when(F.isnotnull("first_issued_at"), "in_flight")
        .otherwise("no_payment_attempt")
    )
    return (
        invoices.join(outcomes, list(grain), "left")
        .join(reconciliation_summary, list(grain), "left")
        .select(
            *grain,
            "smb_id",
            "payer_id",
            invoice_date.alias("invoice_date"),
            month_of(invoice_date).alias("invoice_month"),
            "invoice_amount",
            "invoice_sent_at",
            "due_date",
            "net_days",
            *[coalesce_false(flag).alias(flag) for flag in FLAG_EVENT_TYPES],
            coalesce_zero("vc_count").alias("vc_count"),
            "first_issued_at",
            "first_captured_at",
            days_between(sent_date, "first_captured_at").alias("days_to_cash"),
            "total_interchange_fee",
            *RECONCILIATION_COLUMNS,
            outcome.alias("invoice_outcome"),
        )
    )


def invoice_captures(events: DataFrame) -> DataFrame:
    """Aggregate capture events, including duplicates, for each invoice that has any."""
    return (
        events.filter(is_type("captured"))
        .groupBy("invoice_id")
        .agg(
            F.count("*").alias("captures"),
            F.min("event_ts").alias("first_captured_at"),
            F.sum("amount").alias("captured_amount"),
            F.sum("interchange_fee").alias("total_interchange_fee"),
        )
    )


def paid_invoices(invoices: DataFrame, events: DataFrame) -> DataFrame:
    """Return captured invoices, adding only the columns derived from capture events.

    Most marts need only these columns and accept either this or the full fact table. When built from
    the raw tables this is much cheaper, because all other events are filtered out before the shuffle.
    """
    return invoices.join(invoice_captures(events), "invoice_id").withColumn(
        "was_captured", F.lit(True)
    )

"""Accounts receivable analytics: three-way matching, aging, and reconciliation backlog and delays."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import coalesce_zero, percent, total, total_amount
from tallyhouse.functions.times import (
    MICROS_PER_HOUR,
    day_of,
    days_between,
    date_sequence,
    micros_between,
    month_of,
    month_sequence,
)
from tallyhouse.operators.joins import join_null_safe, lookup, union_by_name
from tallyhouse.operators.percentiles import MEDIAN, exact_percentiles
from tallyhouse.params import DEFAULT_PARAMS, Params
from tallyhouse.session import checkpoint
from tallyhouse.warehouse.dimensions import reporting_days, with_smb_attributes
from tallyhouse.warehouse.invoice_fact import invoice_captures

# Inclusive upper bound on days overdue for each bucket. Anything above falls into 'over_90'.
AGING_BUCKETS = {"current": 0, "1_30": 30, "31_60": 60, "61_90": 90}

DELAY_PERCENTILES = {
    "p50_hours": MEDIAN,
    "p90_hours": Decimal("0.9"),
    "p99_hours": Decimal("0.99"),
}


def three_way_match(
    invoices: DataFrame, events: DataFrame, reconciliations: DataFrame
) -> DataFrame:
    """Return invoices whose invoiced, captured and booked amounts differ.

    The recorded reconciliation status is ignored.
    """
    booked_totals = reconciliations.groupBy("invoice_id").agg(
        F.count("*").alias("records"), F.sum("amount_received").alias("received_amount")
    )
    metric_cols = ("captures", "captured_amount", "records", "received_amount")
    captures, captured, records, received = map(F.col, metric_cols)
    invoiced = F.col("invoice_amount")
    finding = (
        F.when(captures == 0, F.when(records > 0, "booked_not_captured"))
        .when(records == 0, "captured_not_booked")
        .when(invoiced.isNull(), "no_invoice_amount")
        .when(captured > invoiced, "over_captured")
        .when(captured < invoiced, "under_captured")
        .when(received > captured, "over_booked")
        .when(received < captured, "under_booked")
    )
    return (
        invoices.join(invoice_captures(events), "invoice_id", "left")
        .join(booked_totals, "invoice_id", "left")
        .select(
            "invoice_id",
            "smb_id",
            invoiced,
            *[coalesce_zero(name).alias(name) for name in metric_cols],
        )
        .withColumn("finding", finding)
        .filter(F.isnotnull("finding"))
    )


def receivables_aging(
    invoices: DataFrame, events: DataFrame, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Aggregate uncaptured invoices by month end and aging bucket.

    Each invoice is exploded only to the month ends at which it is open, so most produce no rows.
    """
    current_month = month_of(F.lit(params.as_of + timedelta(days=1)))
    open_from = month_of(
        F.greatest(day_of("invoice_sent_at"), F.lit(params.calendar_start))
    )
    open_until = F.add_months(F.least(month_of("first_captured_at"), current_month), -1)
    return (
        invoices.filter(F.col("invoice_amount") > 0)
        .join(invoice_captures(events), "invoice_id", "left")
        .withColumn("month", F.explode(month_sequence(open_from, open_until)))
        .withColumn("month_end", F.last_day("month"))
        .groupBy(
            "month_end",
            _aging_bucket(days_between("due_date", "month_end")).alias("bucket"),
        )
        .agg(
            F.count("*").alias("invoices"),
            total_amount("invoice_amount").alias("open_amount"),
            F.count_distinct("payer_id").alias("payers"),
        )
    )


def _aging_bucket(days_overdue: Column) -> Column:
    bucket = F.when(days_overdue.isNull(), "no_due_date")
    for name, max_days in AGING_BUCKETS.items():
        bucket = bucket.when(days_overdue <= max_days, name)
    return bucket.otherwise("over_90")


def unreconciled_backlog(
    paid_invoices: DataFrame,
    reconciliations: DataFrame,
    params: Params = DEFAULT_PARAMS,
) -> DataFrame:
    """Compute the daily backlog of captured invoices with no matched reconciliation record yet.

    Invoices are pre-aggregated by the dates they enter and clear the backlog. Only those
    aggregates, whose row count is bounded by the calendar, are exploded to the days in between.
    """
    first_matches = (
        reconciliations.filter(
            "reconciliation_status = 'matched' AND reconciled_at IS NOT NULL"
        )
        .groupBy("invoice_id")
        .agg(F.min("reconciled_at").alias("matched_at"))
    )
    cleared_at = F.when(
        F.isnotnull("matched_at"), F.greatest("matched_at", "first_captured_at")
    )
    day = F.col("date_key")
    invoice_count = F.col("invoices")
    entered_on = F.col("entered_on")
    cleared_on = F.col("cleared_on")
    report_dates = date_sequence(
        F.greatest(entered_on, F.lit(params.calendar_start)),
        F.least(cleared_on, F.lit(params.as_of)),
    )
    backlog_days = (
        paid_invoices.join(first_matches, "invoice_id", "left")
        .withColumns(
            {
                "entered_on": day_of("first_captured_at"),
                "cleared_on": day_of(cleared_at),
            }
        )
        .groupBy(entered_on, cleared_on)
        .agg(F.count("*").alias("invoices"), F.sum("invoice_amount").alias("amount"))
        .withColumn("date_key", F.explode(report_dates))
    )
    is_open = ~day.eqNullSafe(cleared_on)
    return (
        union_by_name(
            [backlog_days, reporting_days(paid_invoices.sparkSession, params)]
        )
        .groupBy(day)
        .agg(
            total(F.when(day == entered_on, invoice_count)).alias("entered"),
            total(F.when(day == cleared_on, invoice_count)).alias("cleared"),
            total(F.when(is_open, invoice_count)).alias("open_invoices"),
            total_amount(F.when(is_open, F.col("amount"))).alias("open_amount"),
            F.datediff(day, F.min(F.when(is_open, entered_on))).alias(
                "oldest_open_days"
            ),
        )
    )


def reconciliation_delays(
    paid_invoices: DataFrame,
    reconciliations: DataFrame,
    smbs: DataFrame,
    params: Params = DEFAULT_PARAMS,
) -> DataFrame:
    """Compute exact percentiles of reconciliation delay by source system and size tier.

    The delay is the hours from an invoice's first capture to each of its reconciliation records.
    """
    group_cols = ("source_system", "size_tier")
    captures = with_smb_attributes(paid_invoices, smbs, "size_tier").select(
        "invoice_id", "first_captured_at", "size_tier"
    )
    dated_records = reconciliations.filter(F.isnotnull("reconciled_at"))
    delay_counts = checkpoint(
        lookup(dated_records, captures, "invoice_id", how="inner")
        .groupBy(
            *group_cols,
            micros_between("first_captured_at", "reconciled_at").alias("micros"),
        )
        .count()
    )
    slow_count = total(
        F.when(F.col("micros") > params.slow_hours * MICROS_PER_HOUR, F.col("count"))
    )
    group_stats = delay_counts.groupBy(*group_cols).agg(
        F.sum("count").alias("records"),
        percent(slow_count, F.sum("count")).alias("slow_pct"),
    )
    percentiles = exact_percentiles(
        delay_counts, group_cols, "micros", "count", DELAY_PERCENTILES
    )
    return join_null_safe(group_stats, percentiles, group_cols).select(
        *group_cols,
        "records",
        *[
            (F.col(name).cast("double") / MICROS_PER_HOUR).alias(name)
            for name in DELAY_PERCENTILES
        ],
        F.col("slow_pct").alias(f"over_{params.slow_hours}h_pct"),
    )

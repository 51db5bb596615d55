"""Match captures to reconciliation entries, regardless of which arrives first.

A stream-stream outer join requires watermarks, which drop late rows, and would pair every capture
of an invoice with every entry. Instead, both sides are persisted, and each micro-batch rematches
the affected invoices in a single sorted pass.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.cards import is_type
from tallyhouse.functions.times import (
    timestamp_ntz_lit,
    micros_between,
    month_of,
    month_sequence,
)
from tallyhouse.operators.joins import filter_by_keys, union_by_name
from tallyhouse.operators.ordering import order_rows, running_min
from tallyhouse.params import DEFAULT_PARAMS, Params
from tallyhouse.session import scratch_table
from tallyhouse.sources.tables import (
    StoredTable,
    collect_partition_names,
    assign_partition,
)

CAPTURE_COLUMNS = ("event_id", "invoice_id", "captured_at")
RECONCILIATION_COLUMNS = ("reconciled_at", "reconciliation_id", "reconciliation_status")


def union_captures_and_reconciliations(
    events: DataFrame, reconciliations: DataFrame
) -> DataFrame:
    """Union staged captures with the staged reconciliations that have an invoice ID and timestamp."""
    captures = events.filter(is_type("captured")).withColumnRenamed(
        "event_ts", "captured_at"
    )
    entries = reconciliations.dropna(subset=["invoice_id", "reconciled_at"])
    return union_by_name(
        [
            captures.select(*CAPTURE_COLUMNS),
            entries.select("invoice_id", *RECONCILIATION_COLUMNS),
        ]
    )


def match_captures(sides: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Match each capture to its invoice's next entry within the time limit, and add ``timeliness``.

    This is a forward as-of join: with an invoice's rows sorted newest first, the running minimum
    over entries is the earliest entry at or after each capture.
    """
    is_capture = F.isnotnull("event_id")
    reverse_time_key = micros_between(
        F.coalesce("captured_at", "reconciled_at"), timestamp_ntz_lit(date.max)
    )
    ordered = order_rows(
        sides.withColumns({"age": reverse_time_key, "is_capture": is_capture}),
        ["age", "is_capture", "event_id", "reconciliation_id"],
        keys=["invoice_id"],
    )
    deadline = F.col("captured_at") + timedelta(hours=params.slow_hours)
    match = F.when(F.col("next_entry.reconciled_at") <= deadline, F.col("next_entry"))
    timeliness = (
        F.when(match.isNotNull(), "in_time")
        .when(deadline < timestamp_ntz_lit(params.as_of), "overdue")
        .otherwise("waiting")
        .alias("timeliness")
    )
    match_columns = ("reconciliation_id", "reconciled_at", "reconciliation_status")
    return (
        ordered.with_running(
            next_entry=running_min(
                F.when(~is_capture, F.struct(*RECONCILIATION_COLUMNS))
            )
        )
        .rows()
        .filter(is_capture)
        .select(
            *CAPTURE_COLUMNS,
            *[match[name].alias(name) for name in match_columns],
            timeliness
        )
    )


def merge_matches(
    matches: StoredTable,
    entries: StoredTable,
    params: Params,
    sides: DataFrame,
    batch: int,
) -> None:
    """Upsert a micro-batch's entries, then match its captures and any affected stored captures.

    Reads are pruned to the month partitions within the time limit of the batch's rows. If the job
    stops between the two writes, the retry is safe because upserting the entries is idempotent.
    """
    sides = scratch_table(sides)
    time_limit = timedelta(hours=params.slow_hours)
    reconciled_at = F.col("reconciled_at")
    captured_at = F.col("captured_at")
    new_entries = sides.filter(F.isnull("event_id")).select(
        "invoice_id", *RECONCILIATION_COLUMNS
    )
    entries.upsert(
        assign_partition(new_entries, month_of(reconciled_at)), ["reconciliation_id"]
    )
    if matches.exists:
        stored_captures = matches.read(
            _month_partitions_between(
                new_entries, reconciled_at - time_limit, reconciled_at
            )
        )
        affected_captures = filter_by_keys(stored_captures, new_entries, "invoice_id")
        captures = union_by_name(
            [affected_captures, sides.dropna(subset="event_id")]
        ).select(*CAPTURE_COLUMNS)
        captures = scratch_table(captures)
        candidate_entries = entries.read(
            _month_partitions_between(captures, captured_at, captured_at + time_limit)
        )
        sides = union_by_name(
            [captures, filter_by_keys(candidate_entries, captures, "invoice_id")]
        )
    updated_matches = assign_partition(
        match_captures(sides, params), month_of(captured_at)
    )
    matches.upsert(updated_matches, ["event_id"], batch=batch)


def _month_partitions_between(df: DataFrame, start: Column, end: Column) -> list[str]:
    months = df.select(
        F.explode(month_sequence(month_of(start), month_of(end))).alias("month")
    )
    return collect_partition_names(assign_partition(months, F.col("month")))

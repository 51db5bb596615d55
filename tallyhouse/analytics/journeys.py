"""Path analysis of each invoice's event sequence, across all of its cards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.cards import is_type
from tallyhouse.functions.numbers import percent, total_amount
from tallyhouse.functions.times import (
    MICROS_PER_HOUR,
    timestamp_ntz_lit,
    micros_between,
)
from tallyhouse.operators.absorption import absorption_probabilities
from tallyhouse.operators.ordering import (
    OrderedRows,
    order_rows,
    previous_row,
    running_sum,
)
from tallyhouse.operators.percentiles import MEDIAN, exact_percentiles
from tallyhouse.params import DEFAULT_PARAMS, Params
from tallyhouse.session import scratch_table
from tallyhouse.warehouse.dimensions import join_known_smbs

STEP_SEPARATOR = ">"


def build_invoice_paths(events: DataFrame) -> DataFrame:
    """Return each invoice's event ``path`` and the ``micros`` between its first and last event.

    Consecutive events of the same type collapse into one step. Steps are collapsed and concatenated
    per slice, so only the path text is ever collected for an invoice, not all of its events.
    """
    is_new_step = ~F.col("event_type").eqNullSafe(F.col("before.event_type"))
    step = F.struct("event_ts", "event_id", F.col("event_type").alias("text"))
    ordered_events = _order_invoice_events(events).with_running(
        before=previous_row("event_type")
    )
    paths = ordered_events.pieces(
        _concat_ordered_text(F.when(is_new_step, step)).alias("text"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )
    if ordered_events.has_slices:
        paths = paths.groupBy("invoice_id").agg(
            _concat_ordered_text(
                F.when(F.isnotnull("text"), F.struct("piece", "text"))
            ).alias("text"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    duration_micros = micros_between("first_ts", "last_ts").alias("micros")
    return paths.select("invoice_id", F.col("text").alias("path"), duration_micros)


def payment_paths(invoices: DataFrame, events: DataFrame) -> DataFrame:
    """Return the invoice count, invoiced amount and median duration for each path.

    Paths can be very long, so their hash is the grouping and join key and the text is attached last.
    """
    path = F.coalesce("path", F.lit(""))
    path_hash = F.unhex(F.sha2(path, 256)).alias("digest")
    invoice_paths = scratch_table(
        invoices.join(build_invoice_paths(events), "invoice_id", "left").select(
            path_hash, path.alias("path"), "micros", "invoice_amount"
        )
    )
    duration_counts = invoice_paths.groupBy("digest", "micros").count()
    medians = exact_percentiles(
        duration_counts, ["digest"], "micros", "count", {"median": MEDIAN}
    )
    total_invoices = invoice_paths.agg(F.count("*")).scalar()
    return (
        invoice_paths.groupBy("digest")
        .agg(
            F.first("path").alias("path"),
            F.count("*").alias("invoices"),
            total_amount("invoice_amount").alias("invoiced_amount"),
        )
        .join(medians, "digest", "left")
        .select(
            "path",
            "invoices",
            percent(F.col("invoices"), total_invoices).alias("share_pct"),
            "invoiced_amount",
            (F.col("median").cast("double") / MICROS_PER_HOUR).alias("median_hours"),
        )
    )


def capture_odds_by_state(
    invoices: DataFrame,
    events: DataFrame,
    smbs: DataFrame,
    params: Params = DEFAULT_PARAMS,
) -> DataFrame:
    """Estimate the probability of eventual capture, per industry and latest event type.

    Current-month invoices are excluded: many are still in progress and would count as never captured.
    """
    is_capture = is_type("captured").cast("int")
    mature_invoices = invoices.filter(
        F.col("invoice_sent_at") < timestamp_ntz_lit(params.as_of.replace(day=1))
    )
    transition_counts = (
        _order_invoice_events(events)
        .with_running(
            before=previous_row("event_type"), captures=running_sum(is_capture)
        )
        .rows()
        .filter(F.col("captures") == is_capture)
        .groupBy("invoice_id", F.col("before.event_type").alias("origin"), "event_type")
        .count()
        .join(join_known_smbs(mature_invoices, smbs, "industry"), "invoice_id")
        .groupBy(
            F.col("industry").alias("chain"),
            "origin",
            F.col("event_type").alias("state"),
        )
        .agg(F.sum("count").alias("count"))
    )
    probabilities = absorption_probabilities(transition_counts, goal="captured")
    return probabilities.toDF("industry", "event_type", "moves", "capture_probability")


def _order_invoice_events(events: DataFrame) -> OrderedRows:
    valid_events = events.select(
        "invoice_id", "event_ts", "event_id", "event_type"
    ).dropna()
    return order_rows(valid_events, ["event_ts", "event_id"], keys=["invoice_id"])


def _concat_ordered_text(struct_col: Column) -> Column:
    """Aggregate non-null structs by concatenating their ``text`` in sort order; null if there are none."""
    sorted_structs = F.sort_array(F.collect_list(struct_col))
    return F.when(
        F.size(sorted_structs) > 0, F.array_join(sorted_structs["text"], STEP_SEPARATOR)
    )

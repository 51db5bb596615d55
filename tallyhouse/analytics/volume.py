"""Payment volume by time period and segment, with exact distinct counts of SMBs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.cards import is_type
from tallyhouse.functions.numbers import (
    AMOUNT_TOTAL_TYPE,
    distinct_sketch,
    total,
    total_amount,
    total_fee,
)
from tallyhouse.functions.times import day_of, month_of
from tallyhouse.operators.joins import union_by_name
from tallyhouse.params import DEFAULT_PARAMS, Params
from tallyhouse.sources.tables import StoredTable, assign_partition
from tallyhouse.warehouse.dimensions import industry_days, join_known_smbs
from tallyhouse.warehouse.invoice_fact import invoice_captures

TRAILING_DAYS = 28
PAYER_SUMMARY_KEY = ("industry", "sent_month")


def daily_payment_volume(
    events: DataFrame, smbs: DataFrame, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Aggregate captures, GMV, fees and active SMBs by industry and day, including inactive days.

    Each active day keeps an SMB in the trailing count until its next active day or for 28 days,
    whichever comes first. A running sum of these interval entries and exits counts each SMB once
    without exploding its rows to every day of the window.
    """
    day = F.col("date_key")
    smb_days = (
        events.filter(is_type("captured"))
        .groupBy("smb_id", day_of("event_ts").alias("date_key"))
        .agg(
            F.count("*").alias("captures"),
            F.sum("amount").alias("gmv"),
            F.sum("interchange_fee").alias("fees"),
        )
        .filter(day.between(params.calendar_start, params.as_of))
    )
    next_active_day = F.lead(day).over(Window.partitionBy("smb_id").orderBy(day))
    active_intervals = smb_days.withColumn(
        "exit_day", F.least(next_active_day, F.date_add(day, TRAILING_DAYS))
    )
    entry_and_exit = F.posexplode(F.array(day, "exit_day")).alias("move", "date_key")
    transitions = join_known_smbs(active_intervals, smbs, "industry").select(
        "industry", "captures", "gmv", "fees", entry_and_exit
    )
    is_entry = F.col("move") == 0

    industry_window = Window.partitionBy("industry").orderBy(day)
    trailing_gmv = F.sum("gmv").over(industry_window.rowsBetween(1 - TRAILING_DAYS, 0))
    return (
        union_by_name(
            [transitions, industry_days(smbs, params.calendar_start, params.as_of)]
        )
        .groupBy(day, "industry")
        .agg(
            total(F.when(is_entry, F.col("captures"))).alias("captures"),
            total_amount(F.when(is_entry, F.col("gmv"))).alias("gmv"),
            total_fee(F.when(is_entry, F.col("fees"))).alias("fees"),
            F.count_if(is_entry).alias("active_smbs"),
            F.count_if(~is_entry).alias("exits"),
        )
        .filter(day <= params.as_of)
        .withColumn("gmv_28d", trailing_gmv.cast(AMOUNT_TOTAL_TYPE))
        .withColumn(
            "active_smbs_28d",
            F.sum(F.col("active_smbs") - F.col("exits")).over(industry_window),
        )
        .drop("exits")
    )


def revenue_cube(invoices: DataFrame, events: DataFrame, smbs: DataFrame) -> DataFrame:
    """Build a cube of invoices, invoicing SMBs, GMV and revenue by month, industry, state and tier.

    An SMB has one industry, state and tier, so SMB counts are additive across those dimensions.
    Totals across months count each SMB in its first month only. This lets the cube run on a small
    pre-aggregated input.
    """
    attributes = ("industry", "state_code", "size_tier")
    smb_months = (
        invoices.join(invoice_captures(events), "invoice_id", "left")
        .groupBy("smb_id", month_of("invoice_sent_at").alias("sent_month"))
        .agg(
            F.count("*").alias("invoices"),
            F.count("captures").alias("captured_invoices"),
            total_amount(
                F.when(F.isnotnull("captures"), F.col("invoice_amount"))
            ).alias("gmv"),
            total_fee("total_interchange_fee").alias("revenue"),
        )
        .withColumn(
            "first_month", F.min("sent_month").over(Window.partitionBy("smb_id"))
        )
    )
    segment_months = (
        join_known_smbs(smb_months, smbs, *attributes)
        .groupBy("sent_month", *attributes)
        .agg(
            *[
                F.sum(c).alias(c)
                for c in ("invoices", "captured_invoices", "gmv", "revenue")
            ],
            F.count("*").alias("senders"),
            F.count_if(F.col("sent_month") == F.col("first_month")).alias(
                "new_senders"
            ),
        )
    )
    is_all_months = F.grouping("sent_month") == 1
    smb_count = F.when(is_all_months, F.sum("new_senders")).otherwise(F.sum("senders"))
    cube = segment_months.cube("sent_month", *attributes).agg(
        F.sum("invoices").alias("invoices"),
        smb_count.alias("smbs"),
        F.sum("captured_invoices").alias("captured_invoices"),
        total_amount("gmv").alias("gmv"),
        total_fee("revenue").alias("revenue"),
        F.grouping_id().cast("int").alias("totalled"),
    )
    return cube.select("totalled", *cube.columns[:-1])


def update_payer_summaries(
    summary_table: StoredTable,
    invoice_table: StoredTable,
    invoices: DataFrame,
    smbs: DataFrame,
) -> None:
    """Update the invoice count and payer HLL sketch (at most 16 kB) for each industry and month.

    Adding a payer to a sketch is idempotent, but the exact count would double-count a repeated
    invoice. Invoices are therefore upserted into ``invoice_table``, and its changed month
    partitions are re-aggregated.
    """
    month = F.col("sent_month")
    payer_invoices = join_known_smbs(
        invoices.filter(F.isnotnull("payer_id")), smbs, "industry"
    ).select(
        "invoice_id",
        "payer_id",
        "industry",
        month_of("invoice_sent_at").alias("sent_month"),
    )
    invoice_table.upsert(assign_partition(payer_invoices, month), ["invoice_id"])
    changed_partitions = invoice_table.changed_parts(
        summary_table.notes.get("counted", {})
    )
    agg_exprs = F.count("*").alias("invoices"), distinct_sketch("payer_id").alias(
        "payer_sketch"
    )
    updates = (
        invoice_table.read(changed_partitions)
        .groupBy(*PAYER_SUMMARY_KEY)
        .agg(*agg_exprs)
    )
    summary_table.put_parts(
        assign_partition(updates, month),
        drop=changed_partitions,
        counted=invoice_table.parts,
    )


def estimate_payer_reach(summaries: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct payers using only the summary sketches."""
    cumulative_window = Window.partitionBy("industry").orderBy("sent_month")
    cumulative_sketch = F.hll_union_agg("payer_sketch").over(cumulative_window)
    return summaries.select(
        *PAYER_SUMMARY_KEY,
        "invoices",
        F.hll_sketch_estimate("payer_sketch").alias("payers"),
        F.hll_sketch_estimate(cumulative_sketch).alias("payers_to_date"),
    )

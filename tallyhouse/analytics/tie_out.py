"""Reconciliation of captured fees against the two marts that report revenue.

Captures are pre-aggregated by month and card or invoice before any join to avoid hot-key skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.cards import ISSUANCE_EVENT_TYPES, is_type, value_if_type
from tallyhouse.functions.numbers import coalesce_false, coalesce_zero, total
from tallyhouse.functions.times import month_of
from tallyhouse.operators.joins import flag_listed, lookup, union_by_name


def revenue_tie_out(
    events: DataFrame, invoices: DataFrame, smbs: DataFrame, acquisitions: DataFrame
) -> DataFrame:
    """Compare logged fees with reported fees by mart, capture month and ``treatment``."""
    marts = {
        "mart_virtual_card_lifecycle": _reconcile_card_mart(events, smbs),
        "mart_channel_unit_economics": _reconcile_channel_mart(
            events, invoices, smbs, acquisitions
        ),
    }
    reported_fees = F.when(
        F.col("treatment") == "counted", F.col("fees") * F.col("times")
    )
    return (
        union_by_name(df.withColumn("mart", F.lit(name)) for name, df in marts.items())
        .groupBy("mart", "capture_month", "treatment")
        .agg(
            F.sum("captures").alias("captures"),
            total("fees").cast("decimal(28,4)").alias("logged_fees"),
            total(reported_fees).cast("decimal(28,4)").alias("reported_fees"),
        )
    )


def _reconcile_card_mart(events: DataFrame, smbs: DataFrame) -> DataFrame:
    """Classify captured fees by their treatment in the card mart.

    The mart reports only the largest fee per card. Window partitions stay small because they hold
    one row per card and month.
    """
    fee = F.col("interchange_fee")
    card_window = Window.partitionBy("virtual_card_id")
    fee_sort_key = F.struct(fee.isNull(), (-fee).alias("negated"), "event_id")
    card_months = events.groupBy(
        "virtual_card_id",
        month_of(value_if_type("captured", "event_ts")).alias("capture_month"),
    ).agg(
        F.min("smb_id").alias("smb_id"),
        F.bool_or(is_type(*ISSUANCE_EVENT_TYPES)).alias("issued"),
        F.bool_or(is_type("chargeback")).alias("chargebacked"),
        F.count_if(is_type("captured")).alias("captures"),
        total(value_if_type("captured", "interchange_fee")).alias("fees"),
        F.min(F.when(is_type("captured"), fee_sort_key)).alias("best"),
    )
    enriched_months = card_months.withColumns(
        {
            "smb_id": F.min("smb_id").over(card_window),
            "issued": coalesce_false(F.bool_or("issued").over(card_window)),
            "chargebacked": F.bool_or("chargebacked").over(card_window),
            "largest": F.when(
                F.col("best") == F.min("best").over(card_window), F.col("best")
            ),
        }
    )
    exclusion_reason = (
        F.when(~F.col("issued"), "orphan_card")
        .when(~F.col("has_smb"), "unknown_smb")
        .when(F.col("chargebacked"), "chargebacked")
    )

    def build_allocation(treatment: str, captures: Column, fees: Column) -> Column:
        label = F.coalesce(exclusion_reason, F.lit(treatment)).alias("treatment")
        return F.struct(
            label, captures.alias("captures"), fees.cast("decimal(22,4)").alias("fees")
        )

    counted_captures = F.isnotnull("largest").cast("long")
    counted_fee = coalesce_zero(-F.col("largest.negated"))
    allocations = F.array(
        build_allocation("counted", counted_captures, counted_fee),
        build_allocation(
            "extra_capture",
            F.col("captures") - counted_captures,
            F.col("fees") - counted_fee,
        ),
    )
    return (
        flag_listed(enriched_months.filter("captures > 0"), smbs, "smb_id", "has_smb")
        .select("capture_month", F.lit(1).alias("times"), F.inline(allocations))
        .filter("captures > 0")
    )


def _reconcile_channel_mart(
    events: DataFrame, invoices: DataFrame, smbs: DataFrame, acquisitions: DataFrame
) -> DataFrame:
    """Classify captured fees by their treatment in the channel mart.

    The mart counts an SMB's fees once for each of its acquisitions with a non-null channel.
    """
    invoice_months = (
        events.filter(is_type("captured"))
        .groupBy("invoice_id", month_of("event_ts").alias("capture_month"))
        .agg(F.count("*").alias("captures"), total("interchange_fee").alias("fees"))
    )
    invoice_smbs = invoices.selectExpr("invoice_id", "smb_id", "true AS has_invoice")
    channel_counts = acquisitions.groupBy("smb_id").agg(
        F.count("channel").cast("int").alias("times")
    )
    enriched_months = flag_listed(
        lookup(invoice_months, invoice_smbs, "invoice_id"), smbs, "smb_id", "has_smb"
    )
    treatment = (
        F.when(F.isnull("has_invoice"), "no_invoice")
        .when(~F.col("has_smb"), "unknown_smb")
        .when(coalesce_zero("times") == 0, "no_channel")
        .otherwise("counted")
    )
    return lookup(enriched_months, channel_counts, "smb_id").select(
        "capture_month", "times", treatment.alias("treatment"), "captures", "fees"
    )

"""Returns on acquisition spend. ``smbs`` must be ``attributed_smbs``, with one channel per SMB."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.cards import is_type
from tallyhouse.functions.numbers import percent, safe_divide, total_amount, total_fee
from tallyhouse.functions.times import day_of, days_between
from tallyhouse.operators.joins import join_null_safe, lookup, union_by_name
from tallyhouse.operators.percentiles import MEDIAN, percentile, with_ranks
from tallyhouse.params import DEFAULT_PARAMS, Params
from tallyhouse.warehouse.channel_mart import smb_revenue
from tallyhouse.warehouse.dimensions import join_known_smbs, with_smb_attributes
from tallyhouse.warehouse.invoice_fact import invoice_captures
from tallyhouse.warehouse.retention_mart import activity_spans, span_includes

COHORT_KEYS = ("channel", "cohort_month")


def activation_funnel(
    smbs: DataFrame, invoices: DataFrame, events: DataFrame
) -> DataFrame:
    """Count SMBs that enrol, activate, invoice and get paid. Each stage is a subset of the previous."""
    smb_invoice_stats = (
        invoices.join(invoice_captures(events), "invoice_id", "left")
        .groupBy("smb_id")
        .agg(
            F.count("*").alias("sent"),
            F.min("first_captured_at").alias("first_paid_at"),
        )
    )
    is_activated = F.isnotnull("activated_at")
    days_to_payment = F.when(is_activated, days_between("enrolled_at", "first_paid_at"))
    counts_by_days = (
        smbs.join(smb_invoice_stats, "smb_id", "left")
        .groupBy(*COHORT_KEYS, days_to_payment.alias("days"))
        .agg(
            F.count("*").alias("enrolled"),
            F.count_if(is_activated).alias("activated"),
            F.count_if(is_activated & F.isnotnull("sent")).alias("invoiced"),
            F.count(days_to_payment).alias("paid"),
        )
    )
    return (
        with_ranks(counts_by_days, COHORT_KEYS, "days", "paid")
        .groupBy(*COHORT_KEYS)
        .agg(
            *[
                F.sum(stage).alias(stage)
                for stage in ("enrolled", "activated", "invoiced", "paid")
            ],
            percentile("days", MEDIAN)
            .cast("double")
            .alias("median_days_to_first_payment"),
        )
    )


def campaign_economics(
    smbs: DataFrame, acquisitions: DataFrame, paid_invoices: DataFrame
) -> DataFrame:
    """Aggregate spend, activations and revenue per campaign, using first-touch attribution."""
    campaign_keys = ("channel", "campaign")
    cost = F.col("cac_usd")
    is_known_smb = F.isnotnull("enrolled_at")
    acquisition_spend = with_smb_attributes(
        acquisitions, smbs, "enrolled_at", "activated_at"
    ).select(
        *campaign_keys,
        "acquisition_id",
        cost.alias("spend"),
        F.when(~is_known_smb, cost).alias("unattributed_spend"),
        F.when(is_known_smb & F.isnull("activated_at"), cost).alias("wasted_spend"),
    )
    attributed_revenue = (
        smbs.filter(F.isnotnull("acquired_at"))
        .join(smb_revenue(paid_invoices), "smb_id", "left")
        .select(*campaign_keys, "activated_at", "revenue")
    )
    return (
        union_by_name([acquisition_spend, attributed_revenue])
        .groupBy(*campaign_keys)
        .agg(
            F.count("acquisition_id").alias("acquisitions"),
            *[
                total_amount(c).alias(c)
                for c in ("spend", "unattributed_spend", "wasted_spend")
            ],
            F.count("activated_at").alias("activated_smbs"),
            total_fee("revenue").alias("revenue"),
        )
        .withColumn(
            "cost_per_activation", safe_divide(F.col("spend"), F.col("activated_smbs"))
        )
    )


def cac_payback(
    smbs: DataFrame,
    invoices: DataFrame,
    events: DataFrame,
    params: Params = DEFAULT_PARAMS,
) -> DataFrame:
    """Find the first day on which each cohort's cumulative fees cover its acquisition cost."""
    captures = events.filter(is_type("captured")).select(
        "invoice_id", day_of("event_ts").alias("day"), "interchange_fee"
    )
    smb_captures = lookup(
        captures, invoices.select("invoice_id", "smb_id"), "invoice_id", how="inner"
    )
    daily_fees = (
        join_known_smbs(smb_captures, smbs, *COHORT_KEYS)
        .filter(F.col("day").between(F.col("cohort_month"), params.as_of))
        .groupBy(*COHORT_KEYS, "day")
        .agg(total_fee("interchange_fee").alias("fees"))
        .withColumn(
            "earned",
            F.sum("fees").over(Window.partitionBy(*COHORT_KEYS).orderBy("day")),
        )
    )
    cohorts = smbs.groupBy(*COHORT_KEYS).agg(
        F.count("*").alias("smbs"), total_amount("total_cac").alias("total_cac")
    )
    day_if_paid_back = F.when(F.col("earned") >= F.col("total_cac"), F.col("day"))
    return (
        join_null_safe(cohorts, daily_fees, COHORT_KEYS, "left")
        .groupBy(cohorts.columns)
        .agg(
            total_fee("fees").alias("total_revenue"),
            F.min(day_if_paid_back).alias("payback_date"),
        )
        .withColumn("days_to_payback", days_between("cohort_month", "payback_date"))
    )


def retention_mix_effect(
    smbs: DataFrame, paid_invoices: DataFrame, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Compare each cohort's three-month retention with the rate its channel and tier mix predicts.

    If expected retention declines along with actual retention, the mix shift explains the decline.
    """
    retention_month = F.add_months("cohort_month", params.retention_trend_month)
    segment_window = Window.partitionBy("channel", "size_tier")
    segment_rate = F.sum("retained").over(segment_window) / F.sum("smbs").over(
        segment_window
    )
    return (
        activity_spans(smbs, paid_invoices)
        .filter(retention_month <= params.as_of)
        .groupBy("cohort_month", "channel", "size_tier")
        .agg(
            F.count("*").alias("smbs"),
            F.count_if(span_includes(retention_month)).alias("retained"),
        )
        .withColumn("expected", F.col("smbs") * segment_rate)
        .groupBy("cohort_month")
        .agg(
            F.sum("smbs").alias("smbs"),
            F.sum("retained").alias("retained"),
            percent(F.sum("retained"), F.sum("smbs")).alias("actual_pct"),
            percent(F.sum("expected"), F.sum("smbs")).alias("expected_pct"),
        )
    )

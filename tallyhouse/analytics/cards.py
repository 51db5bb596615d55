"""Card analytics: failure reasons, reissue recovery, success rates, chargebacks and capture times."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.cards import first_event_time, is_type, value_if_type
from tallyhouse.functions.numbers import percent, total_amount
from tallyhouse.functions.times import (
    MICROS_PER_HOUR,
    hours_between,
    timestamp_ntz_lit,
    month_of,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.params import DEFAULT_PARAMS, Params
from tallyhouse.warehouse.dimensions import join_known_smbs, with_smb_attributes

VINTAGE_AGES = (15, 30, 45, 60)

# Z-score for two-sided 95% control limits around the target.
CONFIDENCE_Z_SCORE = 1.96

# Maximum rank error of approximate percentiles, as a fraction of the group size.
PERCENTILE_RELATIVE_ERROR = 0.001


def failure_reasons(events: DataFrame, smbs: DataFrame) -> DataFrame:
    """Aggregate declines and chargebacks by month, industry and reason, with each reason's share."""
    raw_reason = value_if_type("declined", "decline_reason").otherwise(
        F.col("chargeback_reason")
    )
    reason = F.coalesce(
        F.nullif(F.trim(F.lower(raw_reason)), F.lit("")), F.lit("unknown")
    )
    group_keys = ("event_month", "industry", "event_type")
    group_total = F.sum("events").over(Window.partitionBy(*group_keys))
    return (
        with_smb_attributes(
            events.filter(is_type("declined", "chargeback")), smbs, "industry"
        )
        .withColumns({"event_month": month_of("event_ts"), "reason": reason})
        .groupBy(*group_keys, "reason")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("virtual_card_id").alias("cards"),
            total_amount("amount").alias("amount"),
        )
        .withColumn("share_pct", percent(F.col("events"), group_total))
    )


def reissue_recovery(invoices: DataFrame, events: DataFrame) -> DataFrame:
    """Summarize recovery of invoices with an expired card, by expiry month and replacement count."""
    expiries = (
        events.filter(is_type("expired", "reissued"))
        .groupBy("invoice_id")
        .agg(
            first_event_time("expired").alias("expired_at"),
            F.count_distinct(value_if_type("reissued", "virtual_card_id")).alias(
                "replacement_cards"
            ),
        )
        .filter(F.isnotnull("expired_at"))
    )
    recoveries = (
        lookup(events.filter(is_type("captured")), expiries, "invoice_id", how="inner")
        .filter(F.col("event_ts") >= F.col("expired_at"))
        .groupBy("invoice_id")
        .agg(F.min("event_ts").alias("recovered_at"))
    )
    is_recovered = F.isnotnull("recovered_at")
    amount = F.col("invoice_amount")
    return (
        invoices.join(expiries, "invoice_id")
        .join(recoveries, "invoice_id", "left")
        .groupBy(month_of("expired_at").alias("expiry_month"), "replacement_cards")
        .agg(
            F.count("*").alias("invoices"),
            F.count_if(is_recovered).alias("recovered_invoices"),
            total_amount(F.when(is_recovered, amount)).alias("recovered_amount"),
            total_amount(F.when(~is_recovered, amount)).alias("unrecovered_amount"),
            F.avg(hours_between("expired_at", "recovered_at")).alias(
                "avg_hours_to_recover"
            ),
        )
    )


def success_rate_limits(
    cards: DataFrame, smbs: DataFrame, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Test each SMB's monthly first-time success rate against the target, allowing for sample size."""
    target = params.success_target_pct
    original_cards = cards.dropna(subset=["virtual_card_id", "issued_at"]).filter(
        "NOT is_reissued_vc"
    )
    monthly_counts = (
        original_cards.groupBy("smb_id", month_of("issued_at").alias("issue_month"))
        .agg(
            F.count("*").alias("original_vcs"),
            F.count("captured_at").alias("successes"),
        )
        .filter(F.col("issue_month") <= params.as_of)
    )
    rate = percent(F.col("successes"), F.col("original_vcs"))
    margin = CONFIDENCE_Z_SCORE * F.sqrt(
        target * (100 - target) / F.col("original_vcs")
    )
    status = (
        F.when(rate < target - margin, "below_target")
        .when(rate > target + margin, "above_target")
        .otherwise("within_noise")
    )
    return join_known_smbs(monthly_counts, smbs).withColumns(
        {"success_rate_pct": rate, "margin_points": margin, "verdict": status}
    )


def chargeback_vintages(
    events: DataFrame,
    params: Params = DEFAULT_PARAMS,
    ages: Sequence[int] = VINTAGE_AGES,
) -> DataFrame:
    """Compute chargeback rates by capture month and age, counting only cards that reached that age."""
    cutoff = F.col("captured_at") + F.make_dt_interval("age_days")
    is_charged_back = F.col("chargeback_at") <= cutoff
    return (
        events.filter(
            is_type("captured", "chargeback") & F.isnotnull("virtual_card_id")
        )
        .groupBy("virtual_card_id")
        .agg(
            first_event_time("captured").alias("captured_at"),
            first_event_time("chargeback").alias("chargeback_at"),
            F.max(value_if_type("chargeback", "amount")).alias("disputed"),
        )
        .withColumn("age_days", F.explode(F.lit(list(ages))))
        .filter(cutoff <= timestamp_ntz_lit(params.as_of))
        .groupBy(month_of("captured_at").alias("capture_month"), "age_days")
        .agg(
            F.count("*").alias("cards"),
            F.count_if(is_charged_back).alias("chargebacks"),
            percent(F.count_if(is_charged_back), F.count("*")).alias(
                "chargeback_rate_pct"
            ),
            total_amount(F.when(is_charged_back, F.col("disputed"))).alias(
                "chargeback_amount"
            ),
        )
    )


def approx_capture_hours(cards: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 hours to capture from ``cards_with_dims`` in one cheap aggregation."""
    quantiles = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
    hours = F.col("capture_micros") / MICROS_PER_HOUR
    estimates = F.percentile_approx(
        hours, list(quantiles.values()), round(1 / PERCENTILE_RELATIVE_ERROR)
    )
    return (
        cards.filter(F.isnotnull("capture_micros"))
        .groupBy("issue_month", "industry")
        .agg(
            F.count("*").alias("cards"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )

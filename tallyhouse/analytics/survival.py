"""Survival analysis of transacting SMBs, treating those still active as right-censored.

Churn is defined as in the churn backfill, so these functions take raw events and match event types
exactly. ``smbs`` arguments expect ``attributed_smbs``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import coalesce_false, safe_divide, total
from tallyhouse.functions.times import days_between
from tallyhouse.operators.hazards import fit_proportional_hazards
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.params import DEFAULT_PARAMS, Params
from tallyhouse.quality.repairs import get_last_captures
from tallyhouse.session import checkpoint

# Channels and tiers that get their own hazard ratio. All others form the reference group.
COMPARED_CHANNELS = ("direct_sales", "paid_search", "partner_referral", "webinar")
COMPARED_TIERS = ("mid", "large")
DAYS_PER_YEAR = 365


def build_lifetimes(
    smbs: DataFrame, events: DataFrame, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Return activated SMBs that have a capture, with days from activation to churn or cutoff."""
    duration_days = days_between("activated_at", F.least("idle_from", "cutoff"))
    return (
        smbs.filter(F.isnotnull("activated_at"))
        .join(get_last_captures(events, params), "smb_id")
        .withColumn("duration_days", F.greatest(duration_days, F.lit(0)))
    )


def churn_survival(lifetimes: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier curve for each channel from the output of ``build_lifetimes``."""
    return _compute_survival_curves(lifetimes).drop("fees")


def survival_ltv(
    lifetimes: DataFrame, smbs: DataFrame, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Estimate lifetime value per channel as expected days within the horizon times daily revenue."""
    horizon = F.lit(params.ltv_horizon_days)
    duration = F.col("duration_days")
    exit_count = F.col("churned") + F.col("censored")
    next_duration = F.lead(duration).over(
        Window.partitionBy("channel").orderBy(duration)
    )
    days_before_first_step = F.least(F.min(duration), horizon)
    channel_metrics = (
        _compute_survival_curves(lifetimes)
        .withColumn(
            "step_days", F.least(next_duration, horizon) - F.least(duration, horizon)
        )
        .groupBy("channel")
        .agg(
            F.sum(exit_count).alias("subjects"),
            (days_before_first_step + F.expr("sum(survival * step_days)")).alias(
                "expected_days"
            ),
            safe_divide(F.sum("fees"), F.sum(duration * exit_count)).alias(
                "revenue_per_day"
            ),
        )
    )
    channel_costs = smbs.groupBy("channel").agg(F.sum("total_cac").alias("cost"))
    ltv = F.col("expected_days") * F.col("revenue_per_day")
    cac = safe_divide(F.col("cost"), F.col("subjects"))
    return (
        join_null_safe(channel_metrics, channel_costs, ["channel"])
        .withColumns(
            {"ltv": ltv, "cac_per_subject": cac, "ltv_cac_ratio": safe_divide(ltv, cac)}
        )
        .drop("cost")
    )


def churn_hazard_ratios(
    lifetimes: DataFrame, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Estimate adjusted churn hazard ratios for channel, size tier and enrollment date."""
    days_since_start = days_between(F.lit(params.calendar_start), "enrolled_at")
    covariates = {
        **{
            name: coalesce_false(F.col("channel") == name).cast("int")
            for name in COMPARED_CHANNELS
        },
        **{
            name: coalesce_false(F.col("size_tier") == name).cast("int")
            for name in COMPARED_TIERS
        },
        "enrollment_years": days_since_start / DAYS_PER_YEAR,
    }
    grouped_counts = checkpoint(
        lifetimes.withColumns(covariates)
        .groupBy(F.col("duration_days").alias("duration"), *covariates)
        .agg(F.count("*").alias("subjects"), F.count_if("went_idle").alias("events"))
    )
    coefficients = fit_proportional_hazards(grouped_counts, list(covariates))
    results = [
        F.struct(
            F.lit(name).alias("covariate"),
            total(F.when(F.col(name) != 0, F.col("subjects"))).alias("subjects"),
            F.exp(F.lit(coefficient)).alias("hazard_ratio"),
        )
        for name, coefficient in zip(covariates, coefficients.tolist())
    ]
    return grouped_counts.agg(F.array(*results).alias("results")).select(
        F.inline("results")
    )


def _compute_survival_curves(lifetimes: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier curves per channel.

    Subjects are aggregated first, so the windows run over one row per channel and duration.
    """
    duration_asc_window = Window.partitionBy("channel").orderBy("duration_days")
    duration_desc_window = Window.partitionBy("channel").orderBy(
        F.desc("duration_days")
    )
    at_risk = F.sum(F.col("churned") + F.col("censored")).over(duration_desc_window)
    return (
        lifetimes.groupBy("channel", "duration_days")
        .agg(
            F.count_if("went_idle").alias("churned"),
            F.count_if(~F.col("went_idle")).alias("censored"),
            F.sum("fees").alias("fees"),
        )
        .select(
            "channel",
            "duration_days",
            at_risk.alias("at_risk"),
            "churned",
            "censored",
            "fees",
        )
        .withColumn(
            "survival",
            F.product(F.expr("1 - churned / at_risk")).over(duration_asc_window),
        )
    )

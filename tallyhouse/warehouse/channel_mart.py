"""Channel mart: acquisition cost and revenue by channel and cohort."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import (
    AMOUNT_TOTAL_TYPE,
    rounded_percent,
    rounded_ratio,
    total_amount,
    total_fee,
)
from tallyhouse.functions.times import days_between
from tallyhouse.operators.joins import lookup
from tallyhouse.params import DEFAULT_PARAMS, Params


def smb_revenue(invoices: DataFrame) -> DataFrame:
    """Sum GMV and fee revenue per SMB over captured invoices. Chargebacks are not deducted."""
    return (
        invoices.filter("was_captured AND smb_id IS NOT NULL")
        .groupBy("smb_id")
        .agg(
            total_amount("invoice_amount").alias("gmv"),
            total_fee("total_interchange_fee").alias("revenue"),
        )
    )


def channel_cohorts(dim_smb: DataFrame, revenue_by_smb: DataFrame) -> DataFrame:
    """Aggregate SMB counts, CAC and unrounded ``smb_revenue`` by channel and enrollment month."""
    smbs_with_channel = dim_smb.filter(F.isnotnull("acquisition_channel"))
    return (
        lookup(smbs_with_channel, revenue_by_smb, "smb_id")
        .groupBy(
            F.col("acquisition_channel").alias("channel"),
            F.col("enrollment_cohort_month").alias("cohort_month"),
        )
        .agg(
            F.count("*").alias("smbs_acquired"),
            F.count("activated_at").alias("activated_smbs"),
            F.count("churned_at").alias("churned_smbs"),
            F.count("cac_usd").alias("costed_smbs"),
            F.sum("cac_usd").cast(AMOUNT_TOTAL_TYPE).alias("total_cac"),
            total_amount("gmv").alias("total_gmv"),
            total_fee("revenue").alias("revenue"),
        )
    )


def mart_channel_unit_economics(
    dim_smb: DataFrame, revenue_by_smb: DataFrame, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Compute CAC, revenue and lifetime value (LTV) per channel and cohort from ``smb_revenue``.

    The LTV/CAC ratio divides LTV per activated SMB by the mean CAC per acquired SMB. Each metric
    is computed as a single exact fraction and rounded once.
    """
    revenue = F.col("revenue")
    activated_count = F.col("activated_smbs")
    total_cac = F.col("total_cac")
    cac_count = F.col("costed_smbs")
    days_observed = days_between("cohort_month", F.lit(params.as_of))
    multiple_numerator, multiple_denominator = _lifetime_multiple(
        revenue, days_observed, params
    )
    ltv_numerator = revenue * multiple_numerator
    ltv_denominator = activated_count * multiple_denominator
    return channel_cohorts(dim_smb, revenue_by_smb).select(
        "channel",
        "cohort_month",
        "smbs_acquired",
        "activated_smbs",
        "churned_smbs",
        rounded_percent(activated_count, F.col("smbs_acquired")).alias(
            "activation_rate_pct"
        ),
        "total_cac",
        rounded_ratio(total_cac, cac_count, precision=12).alias("avg_cac_per_smb"),
        "total_gmv",
        revenue.cast(AMOUNT_TOTAL_TYPE).alias("total_revenue"),
        rounded_ratio(revenue, activated_count, precision=22).alias(
            "revenue_per_activated_smb"
        ),
        rounded_ratio(ltv_numerator, ltv_denominator, precision=22).alias(
            "ltv_estimate"
        ),
        rounded_ratio(
            ltv_numerator * cac_count, ltv_denominator * total_cac, precision=22
        ).alias("ltv_cac_ratio"),
        rounded_ratio(days_observed, F.lit(params.days_per_month), 8, places=1).alias(
            "months_observed"
        ),
    )


def _lifetime_multiple(
    revenue: Column, days_observed: Column, params: Params
) -> tuple[Column, Column]:
    """Return the ratio of LTV to revenue to date, as a numerator and a denominator.

    The ratio is ``horizon / days_observed`` or the cap, whichever gives the lower LTV. Negative
    revenue and negative ``days_observed`` (a future cohort) each flip the comparison.
    """
    horizon = F.lit(params.ltv_horizon_days)
    cap = F.lit(params.ltv_cap)
    use_projection = (
        F.signum(revenue)
        * F.signum(days_observed)
        * F.signum(horizon - cap * days_observed)
        < 0
    )
    return F.when(use_projection, horizon).otherwise(cap), F.when(
        use_projection, days_observed
    ).otherwise(1)

"""Reports on the channel mart."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.cards import corrected_fee, is_type
from tallyhouse.functions.numbers import (
    AMOUNT_TOTAL_TYPE,
    percent,
    safe_divide,
    rounded_ratio,
    total_amount,
    total_fee,
)
from tallyhouse.params import DEFAULT_PARAMS, Params
from tallyhouse.session import checkpoint
from tallyhouse.warehouse.staging import stg_payment_events


def channel_efficiency(economics: DataFrame) -> DataFrame:
    """Compute each channel's blended CAC and its spend on SMBs that never activated.

    Wasted spend is estimated from the blended CAC; ``campaign_economics`` has the actual spend.
    """
    acquired = F.col("acquired")
    activated = F.col("activated")
    wasted_cac = F.col("wasted_cac")
    blended_cac = safe_divide(F.col("total_cac"), acquired)
    return (
        economics.groupBy("channel")
        .agg(
            F.sum("smbs_acquired").alias("acquired"),
            F.sum("activated_smbs").alias("activated"),
            F.sum("total_cac").cast(AMOUNT_TOTAL_TYPE).alias("total_cac"),
            total_amount("total_revenue").alias("total_revenue"),
        )
        .withColumns(
            {
                "blended_cac": blended_cac,
                "activation_rate_pct": percent(activated, acquired),
                "wasted_cac": (acquired - activated) * blended_cac,
            }
        )
        .withColumn(
            "relative_waste",
            safe_divide(wasted_cac, F.max(wasted_cac).over(Window.partitionBy())),
        )
    )


def revenue_before_and_after_repair(
    invoices: DataFrame, raw_events: DataFrame, params: Params = DEFAULT_PARAMS
) -> tuple[DataFrame, DataFrame]:
    """Compute ``smb_revenue`` from both raw and repaired fees in a single pass over the events."""
    events = stg_payment_events(
        raw_events.withColumn("repaired_fee", corrected_fee(params))
    )
    fee_cols = ("interchange_fee", "repaired_fee")
    smb_totals = checkpoint(
        events.filter(is_type("captured"))
        .groupBy("invoice_id")
        .agg(*[F.sum(c).alias(c) for c in fee_cols])
        .join(invoices, "invoice_id")
        .groupBy("smb_id")
        .agg(
            total_amount("invoice_amount").alias("gmv"),
            *[total_fee(c).alias(c) for c in fee_cols]
        )
    )
    before, after = (
        smb_totals.select("smb_id", "gmv", F.col(c).alias("revenue")) for c in fee_cols
    )
    return before, after


def mean_ltv_cac(economics: DataFrame) -> DataFrame:
    """Compute the unweighted mean of cohort LTV/CAC ratios for each channel."""
    mean_ratio = rounded_ratio(
        F.sum("ltv_cac_ratio"), F.count("ltv_cac_ratio"), precision=22
    )
    return economics.groupBy("channel").agg(
        F.count("*").alias("cohorts"), mean_ratio.alias("mean")
    )


def ltv_cac_by_channel(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rank channels by mean LTV/CAC after a repair, alongside the value before it."""
    rank_window = Window.orderBy(F.desc_nulls_last("avg_ltv_cac_after"), "channel")
    means_after = mean_ltv_cac(after).select(
        "channel", F.col("mean").alias("avg_ltv_cac_after")
    )
    return (
        mean_ltv_cac(before)
        .withColumnRenamed("mean", "avg_ltv_cac_before")
        .join(means_after, "channel")
        .withColumn("channel_rank", F.row_number().over(rank_window))
    )

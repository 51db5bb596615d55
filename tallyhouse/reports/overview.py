"""Dashboard overview: headline KPIs and the first-time success trend."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import percent, rounded_percent, total
from tallyhouse.operators.joins import flag_listed, combine_summaries
from tallyhouse.operators.percentiles import MEDIAN, percentile, with_ranks
from tallyhouse.params import DEFAULT_PARAMS, Params
from tallyhouse.warehouse.exception_mart import exception_type


def success_trend(card_totals: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Compute the success rate per month and network from summed counts, not averaged rates."""
    original_vcs = F.col("original_vcs")
    return (
        card_totals.filter(F.col("issue_month") <= params.as_of)
        .groupBy("issue_month", "card_network")
        .agg(
            F.sum(original_vcs).alias("original_vcs"),
            F.sum("first_time_successes").alias("successes"),
        )
        .withColumn("success_rate_pct", percent(F.col("successes"), original_vcs))
    )


def with_monthly_card_volume(trend: DataFrame) -> DataFrame:
    """Add the monthly count of original cards across all networks."""
    volume = F.sum("original_vcs").over(Window.partitionBy("issue_month"))
    return trend.withColumn("month_original_vcs", volume)


def headline_kpis(
    smbs: DataFrame,
    card_totals: DataFrame,
    invoices: DataFrame,
    params: Params = DEFAULT_PARAMS,
) -> DataFrame:
    """Return activation, first-time success, time-to-cash and exception KPIs as a single row.

    The exception rate's denominator is invoices that stayed captured, so it excludes chargebacks.
    """
    enrolment_summary = smbs.agg(
        F.count("*").alias("enrolled_smbs"),
        F.count("activated_at").alias("activated_smbs"),
    )
    card_summary = card_totals.agg(
        total("original_vcs").alias("original_vcs"),
        total("first_time_successes").alias("successes"),
    )
    by_days_to_cash = (
        flag_listed(invoices.filter("was_captured"), smbs, "smb_id", "has_smb")
        .groupBy("days_to_cash")
        .agg(
            F.count("*").alias("invoices"),
            F.count_if(F.col("has_smb") & exception_type(params).isNotNull()).alias(
                "exceptions"
            ),
            F.count_if(F.col("invoice_outcome") == "captured").alias("kept"),
        )
    )
    invoice_summary = with_ranks(by_days_to_cash, [], "days_to_cash", "invoices").agg(
        percentile("days_to_cash", MEDIAN)
        .cast("decimal(12,1)")
        .alias("median_days_to_cash"),
        total("exceptions").alias("exceptions"),
        total("kept").alias("captured_invoices"),
    )
    return combine_summaries(enrolment_summary, card_summary, invoice_summary).select(
        "enrolled_smbs",
        "activated_smbs",
        _headline_pct("activated_smbs", "enrolled_smbs").alias("activation_pct"),
        "original_vcs",
        _headline_pct("successes", "original_vcs").alias("first_time_success_pct"),
        "median_days_to_cash",
        "exceptions",
        "captured_invoices",
        _headline_pct("exceptions", "captured_invoices").alias("exception_pct"),
    )


def _headline_pct(numerator: str, denominator: str) -> Column:
    return rounded_percent(F.col(numerator), F.col(denominator), precision=12, places=1)

"""Interchange fee pricing and auditing against the rate card."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.cards import NETWORKS, card_network, fee_at_rate, is_type
from tallyhouse.functions.times import day_of
from tallyhouse.operators.joins import lookup
from tallyhouse.params import DEFAULT_PARAMS, Params
from tallyhouse.warehouse.dimensions import with_smb_attributes


def price_interchange(
    events: DataFrame,
    smbs: DataFrame,
    rates: DataFrame,
    params: Params = DEFAULT_PARAMS,
) -> DataFrame:
    """Price each capture by network and industry, using the highest ``rate_id`` if several match."""
    join_keys = ("card_network", "industry")
    rate_card = (
        rates.filter(F.isnotnull("rate_bps"))
        .groupBy(*join_keys)
        .agg(F.max_by("rate_bps", "rate_id").alias("listed_bps"))
    )
    captures = _get_captures_with_industry(events, smbs).withColumn(
        "card_network", card_network()
    )
    rate = _rate_or_default("listed_bps", params)
    return lookup(captures, rate_card, *join_keys).select(
        "event_id",
        *join_keys,
        "amount",
        rate.alias("rate_bps"),
        F.isnull("listed_bps").alias("used_default"),
        fee_at_rate(F.col("amount"), rate).alias("priced_fee"),
    )


def build_rate_periods(rates: DataFrame) -> DataFrame:
    """Return one row per industry and effective period, with each network's rate forward-filled."""
    industry_window = Window.partitionBy("industry").orderBy("effective_from")
    network_rates = [
        F.max_by(
            "rate_bps", F.when(F.col("card_network") == name, F.col("rate_id"))
        ).alias(name)
        for name in NETWORKS
    ]
    return (
        rates.dropna(subset=["industry", "rate_bps", "effective_from"])
        .groupBy("industry", "effective_from")
        .agg(*network_rates)
        .select(
            F.col("industry").alias("rated_industry"),
            "effective_from",
            F.lead("effective_from").over(industry_window).alias("replaced_on"),
            *[
                F.last(name, ignorenulls=True).over(industry_window).alias(name)
                for name in NETWORKS
            ],
        )
    )


def interchange_fee_audit(
    events: DataFrame,
    smbs: DataFrame,
    rates: DataFrame,
    params: Params = DEFAULT_PARAMS,
) -> DataFrame:
    """Check each stored fee against both networks' rates on the capture date and report the match."""
    capture_date = day_of("event_ts")
    join_condition = [
        F.col("industry") == F.col("rated_industry"),
        capture_date >= F.col("effective_from"),
        F.isnull("replaced_on") | (capture_date < F.col("replaced_on")),
    ]
    stored_fee, visa_fee, mastercard_fee = map(
        F.col, ("interchange_fee", "visa_fee", "mastercard_fee")
    )
    scale = params.fee_scale_error
    audit_result = (
        F.when(stored_fee.isNull() | visa_fee.isNull(), "not_checkable")
        .when((stored_fee == visa_fee) & (stored_fee == mastercard_fee), "either")
        .when(stored_fee == visa_fee, "visa")
        .when(stored_fee == mastercard_fee, "mastercard")
        .when(stored_fee.isin(visa_fee * scale, mastercard_fee * scale), "mis_scaled")
        .otherwise("unexplained")
    )
    expected_fees = [
        fee_at_rate(F.col("amount"), _rate_or_default(network, params)).alias(
            f"{network}_fee"
        )
        for network in NETWORKS
    ]
    return (
        _get_captures_with_industry(events, smbs)
        .join(build_rate_periods(rates), join_condition, "left")
        .select("event_id", stored_fee, *expected_fees)
        .withColumn("verdict", audit_result)
    )


def _get_captures_with_industry(events: DataFrame, smbs: DataFrame) -> DataFrame:
    return with_smb_attributes(events.filter(is_type("captured")), smbs, "industry")


def _rate_or_default(rate_col: str, params: Params) -> Column:
    return F.coalesce(rate_col, F.lit(params.default_rate_bps))

"""Staging projections, one per raw table. They normalize columns but never drop rows or fix bad data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.cards import BASIS_POINT
from tallyhouse.functions.times import days_between


def stg_smbs(raw_df: DataFrame) -> DataFrame:
    """Normalize business names, industries and states, and add each SMB's lifecycle status."""
    status = (
        F.when(F.isnull("activated_at"), "never_activated")
        .when(F.isnotnull("churned_at"), "churned")
        .otherwise("active")
    )
    cleaned_columns = {
        "business_name": F.trim("business_name"),
        "industry": F.lower("industry"),
        "state": F.upper("state"),
        "smb_status": status,
    }
    return raw_df.withColumns(cleaned_columns).withColumnRenamed("state", "state_code")


def stg_acquisitions(raw_df: DataFrame) -> DataFrame:
    return _lowercase_columns(raw_df, "channel").withColumnRenamed(
        "cost_usd", "cac_usd"
    )


def stg_interchange_rates(raw_df: DataFrame) -> DataFrame:
    rate_decimal = (F.col("rate_bps") * F.lit(BASIS_POINT)).cast("decimal(14,4)")
    return _lowercase_columns(raw_df, "card_network", "industry").select(
        "rate_id",
        "card_network",
        "industry",
        "rate_bps",
        rate_decimal.alias("rate_decimal"),
        "effective_from",
    )


def stg_invoices(raw_df: DataFrame) -> DataFrame:
    return raw_df.withColumn("net_days", days_between("invoice_sent_at", "due_date"))


def stg_payment_events(raw_df: DataFrame) -> DataFrame:
    return _lowercase_columns(raw_df, "event_type")


def stg_reconciliations(raw_df: DataFrame) -> DataFrame:
    cleaned_df = _lowercase_columns(raw_df, "reconciliation_status", "source_system")
    return cleaned_df.withColumnRenamed("payment_amount_received", "amount_received")


def _lowercase_columns(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({column: F.lower(column) for column in columns})

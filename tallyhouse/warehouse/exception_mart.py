"""Exception mart: captured invoices with a missing, mismatched or late reconciliation."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import hours_between, timestamp_ntz_lit
from tallyhouse.params import DEFAULT_PARAMS, Params
from tallyhouse.warehouse.dimensions import join_known_smbs


def status_exception(params: Params = DEFAULT_PARAMS) -> Column:
    """Return the exception type for a reconciliation status, ignoring timing; null if none."""
    status = F.col("reconciliation_status")
    exceeds_tolerance = F.abs(_amount_delta()) > F.col("invoice_amount") * F.lit(
        params.partial_tolerance
    )
    partial_exception = F.when(exceeds_tolerance, "partial_large_delta").otherwise(
        "partial_small_delta"
    )
    return (
        F.when(status.isNull(), "no_rec_record")
        .when(status == "unmatched", "unmatched")
        .when(status == "partial", partial_exception)
    )


def is_reconciled_late(hours: int) -> Column:
    return F.col("reconciled_at") > F.col("first_captured_at") + timedelta(hours=hours)


def exception_type(params: Params = DEFAULT_PARAMS) -> Column:
    """Return a captured invoice's status or timing exception type; null if it has none."""
    slow_exception = F.when(
        is_reconciled_late(params.slow_hours), "slow_reconciliation"
    )
    return F.when(
        F.col("was_captured"), F.coalesce(status_exception(params), slow_exception)
    )


def mart_reconciliation_exceptions(
    invoices: DataFrame, smbs: DataFrame, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Build one row per exception for known SMBs, aged to ``reconciled_at``, or ``as_of`` if null."""
    attributes = ("business_name", "industry", "size_tier")
    exceptions = invoices.withColumn("exception_type", exception_type(params)).filter(
        F.isnotnull("exception_type")
    )
    aging_end = F.coalesce("reconciled_at", timestamp_ntz_lit(params.as_of))
    return join_known_smbs(exceptions, smbs, *attributes).select(
        "invoice_id",
        "smb_id",
        *attributes,
        "invoice_amount",
        F.col("first_captured_at").alias("captured_at"),
        "reconciled_at",
        "reconciliation_status",
        "amount_received",
        "source_system",
        _amount_delta().alias("reconciliation_delta"),
        hours_between("first_captured_at", "reconciled_at").alias("hours_to_reconcile"),
        hours_between("first_captured_at", aging_end).alias("hours_since_capture"),
        "exception_type",
    )


def _amount_delta() -> Column:
    return F.col("amount_received") - F.col("invoice_amount")

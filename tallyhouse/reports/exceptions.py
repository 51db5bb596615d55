"""Reports on the queue of reconciliation exceptions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import percent, total_amount
from tallyhouse.warehouse.dimensions import join_known_smbs
from tallyhouse.warehouse.exception_mart import is_reconciled_late, status_exception

# Exception types (most severe first) and size tiers (smallest first) shown in the matrix.
SEVERITIES = ("unmatched", "partial_large_delta", "partial_small_delta")
TIERS = ("small", "mid", "large")

CANDIDATE_SLOW_THRESHOLD_HOURS = (24, 48, 72, 96, 120, 168)
WORKLIST_SIZE = 100


def exception_counts(exceptions: DataFrame) -> DataFrame:
    """Count exceptions by type and size tier, with total invoiced amount and absolute delta."""
    return exceptions.groupBy("exception_type", "size_tier").agg(
        F.count("*").alias("exceptions"),
        total_amount("invoice_amount").alias("invoiced_amount"),
        total_amount(F.abs("reconciliation_delta")).alias("absolute_delta"),
    )


def exception_matrix(
    exceptions: DataFrame,
    types: Sequence[str] = SEVERITIES,
    tiers: Sequence[str] = TIERS,
) -> DataFrame:
    """Pivot counts to one row per listed type present and one column per listed tier, plus a total."""
    severity = F.array_position(F.lit(list(types)), F.col("exception_type")).cast("int")
    tier = F.col("size_tier")
    return (
        exceptions.filter(F.col("exception_type").isin(*types))
        .groupBy("exception_type", severity.alias("severity_order"))
        .agg(
            *[F.count_if(tier == name).alias(name) for name in tiers],
            F.count_if(tier.isin(*tiers)).alias("total"),
        )
    )


def exception_risk_by_tier(exceptions: DataFrame) -> DataFrame:
    """Compute each tier's share of the invoiced amount and absolute delta per exception type."""
    type_window = Window.partitionBy("exception_type")
    share_cols = {
        "invoiced_share_pct": "invoiced_amount",
        "delta_share_pct": "absolute_delta",
    }
    return exception_counts(exceptions).withColumns(
        {
            name: percent(F.col(c), F.sum(c).over(type_window))
            for name, c in share_cols.items()
        }
    )


def exception_worklist(exceptions: DataFrame, limit: int = WORKLIST_SIZE) -> DataFrame:
    """Return the top exceptions by amount at risk in each size tier.

    Spark applies the ``row_number`` limit in every task before the shuffle, for limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, so no task receives a whole tier.
    """
    amount_at_risk = F.abs(
        F.coalesce("reconciliation_delta", "invoice_amount", F.lit(0))
    )
    rank_window = Window.partitionBy("size_tier").orderBy(
        amount_at_risk.desc(), "captured_at", "invoice_id"
    )
    return exceptions.select(
        "invoice_id",
        "size_tier",
        F.row_number().over(rank_window).alias("priority"),
        "smb_id",
        "exception_type",
        "captured_at",
        amount_at_risk.alias("amount_at_risk"),
    ).filter(F.col("priority") <= limit)


def slow_threshold_counts(
    invoices: DataFrame,
    smbs: DataFrame,
    threshold_hours: Sequence[int] = CANDIDATE_SLOW_THRESHOLD_HOURS,
) -> DataFrame:
    """Count the exceptions under each candidate slow-reconciliation threshold in a single pass."""
    is_status_exception = F.col("by_status")
    counts = [
        F.struct(
            F.lit(hours).alias("slow_hours"),
            F.count_if(is_status_exception).alias("status_exceptions"),
            F.count_if(~is_status_exception & is_reconciled_late(hours)).alias(
                "slow_exceptions"
            ),
        )
        for hours in threshold_hours
    ]
    return (
        join_known_smbs(invoices.filter("was_captured"), smbs)
        .withColumn("by_status", status_exception().isNotNull())
        .agg(F.array(*counts).alias("counts"))
        .select(F.inline("counts"))
        .withColumn("exceptions", F.col("status_exceptions") + F.col("slow_exceptions"))
    )

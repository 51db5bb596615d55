"""Cohort retention: the share of activated SMBs in each enrollment cohort that transact in later months."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import coalesce_zero, rounded_percent, total
from tallyhouse.functions.times import month_of
from tallyhouse.params import DEFAULT_PARAMS, Params

MONTH_OFFSET = "months_since_enrollment"
RETENTION_GRAIN = ("cohort_month", MONTH_OFFSET, "activity_month")


def cohort_members(smbs: DataFrame) -> DataFrame:
    """Return activated SMBs with their ``cohort_month``."""
    activated = smbs.filter(F.isnotnull("activated_at"))
    return activated.withColumn("cohort_month", month_of("enrolled_at"))


def cohort_sizes(smbs: DataFrame) -> DataFrame:
    return (
        cohort_members(smbs)
        .groupBy("cohort_month")
        .agg(F.count("*").alias("smbs_enrolled"))
    )


def activity_spans(smbs: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return cohort members with the first and last month in which they sent a captured invoice.

    Both months are null for members with no captured invoices.
    """
    spans = (
        invoices.filter("was_captured")
        .groupBy("smb_id")
        .agg(
            month_of(F.min("invoice_sent_at")).alias("first_month"),
            month_of(F.max("invoice_sent_at")).alias("last_month"),
        )
    )
    return cohort_members(smbs).join(spans, "smb_id", "left")


def span_includes(month: Column) -> Column:
    return month.between(F.col("first_month"), F.col("last_month"))


def cohort_spine(cohorts: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Explode each row into one row per month of the retention window, up to the as-of date."""
    offsets = F.sequence(F.lit(0), F.lit(params.retention_months))
    return (
        cohorts.withColumn(MONTH_OFFSET, F.explode(offsets))
        .withColumn("activity_month", F.add_months("cohort_month", F.col(MONTH_OFFSET)))
        .filter(F.col("activity_month") <= params.as_of)
    )


def mart_smb_cohort_retention(
    smbs: DataFrame, invoices: DataFrame, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Compute retention, counting each SMB from its first to last active month, including gaps.

    All SMBs count as active in their enrollment month. A later month reports 0 if no activity span
    has started yet, but is omitted if all spans started by then have already ended.
    """
    month = F.col("activity_month")
    smb_count = F.col("count")
    is_enrollment_month = F.col(MONTH_OFFSET) == 0
    grouped_spans = activity_spans(smbs, invoices).groupBy(
        "cohort_month", "first_month", "last_month"
    )
    monthly_counts = (
        cohort_spine(grouped_spans.count(), params)
        .groupBy(*RETENTION_GRAIN)
        .agg(
            F.sum(smb_count).alias("smbs_enrolled"),
            total(F.when(is_enrollment_month | span_includes(month), smb_count)).alias(
                "smbs_active"
            ),
            F.count_if(F.col("first_month") <= month).alias("spans_begun"),
        )
    )
    return _with_retention_rate(
        monthly_counts.filter("smbs_active > 0 OR spans_begun = 0")
    )


def point_in_time_retention(
    smbs: DataFrame, invoices: DataFrame, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Compute strict retention, counting an SMB only in months in which it sent a captured invoice."""
    active_counts = (
        invoices.filter("was_captured")
        .select("smb_id", month_of("invoice_sent_at").alias("activity_month"))
        .distinct()
        .join(cohort_members(smbs), "smb_id")
        .groupBy("cohort_month", "activity_month")
        .count()
    )
    monthly_counts = cohort_spine(cohort_sizes(smbs), params).join(
        active_counts, ["cohort_month", "activity_month"], "left"
    )
    return _with_retention_rate(
        monthly_counts.withColumn("smbs_active", coalesce_zero("count"))
    )


def _with_retention_rate(monthly_counts: DataFrame) -> DataFrame:
    rate = rounded_percent(F.col("smbs_active"), F.col("smbs_enrolled"))
    return monthly_counts.select(
        *RETENTION_GRAIN, "smbs_enrolled", "smbs_active", rate.alias("retention_pct")
    )

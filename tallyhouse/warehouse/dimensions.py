"""Date and SMB dimensions, and helpers for joining SMB attributes to other DataFrames."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import coalesce_zero, total_amount
from tallyhouse.functions.times import days_between, date_sequence, month_of
from tallyhouse.operators.joins import lookup, union_by_name
from tallyhouse.params import DEFAULT_PARAMS, Params


def dim_date(spark: SparkSession, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Build one row per calendar day. Weeks are ISO weeks, and Sunday is weekday 0."""
    day = F.col("date_key")
    return _date_range(spark, params.calendar_start, params.calendar_end).select(
        day,
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        F.monthname(day).alias("month_name"),
        F.weekofyear(day).alias("week_of_year"),
        (F.dayofweek(day) - 1).alias("day_of_week"),
        F.dayname(day).alias("day_name"),
        F.dayofmonth(day).alias("day_of_month"),
        *[
            F.trunc(day, unit).alias(f"{unit}_start_date")
            for unit in ("month", "quarter", "year")
        ],
        F.dayname(day).isin("Sat", "Sun").alias("is_weekend"),
        F.format_string("%04d-%02d", F.year(day), F.month(day)).alias("year_month"),
    )


def reporting_days(spark: SparkSession, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Return the date spine for daily reports, from ``calendar_start`` through ``as_of``."""
    return _date_range(spark, params.calendar_start, params.as_of)


def industry_days(smbs: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Build a date spine per ``industry``, including null, so days with no activity are reported."""
    days = F.explode(date_sequence(F.lit(start_date), F.lit(end_date)))
    return smbs.select("industry").distinct().withColumn("date_key", days)


def _date_range(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    offsets = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("date_key")
    )


def dim_smb(
    smbs: DataFrame, acquisitions: DataFrame, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Build one row per SMB with its acquisition, tenure and cohort.

    An SMB with multiple acquisitions gets multiple rows. Deduplicating would hide the data quality
    issue, whereas a duplicate key blocks the dimension from being published.
    """
    # Spark cannot split a skewed key on the right side of a left outer join, so the join is
    # expressed as the union of an inner join and an anti join.
    matched_smbs = lookup(acquisitions, smbs, "smb_id", how="inner")
    unmatched_smbs = smbs.join(
        acquisitions.select("smb_id").distinct(), "smb_id", "left_anti"
    )
    tenure_end = F.coalesce(F.col("churned_at").cast("date"), F.lit(params.today))
    return union_by_name([matched_smbs, unmatched_smbs]).select(
        "smb_id",
        "business_name",
        "industry",
        "state_code",
        "size_tier",
        "enrolled_at",
        "activated_at",
        "churned_at",
        "smb_status",
        F.col("channel").alias("acquisition_channel"),
        F.col("campaign").alias("acquisition_campaign"),
        "cac_usd",
        "acquired_at",
        days_between("acquired_at", "enrolled_at").alias("days_acquisition_to_enroll"),
        days_between("enrolled_at", "activated_at").alias("days_enroll_to_activate"),
        days_between("enrolled_at", tenure_end).alias("tenure_days"),
        month_of("enrolled_at").alias("enrollment_cohort_month"),
    )


def attributed_smbs(smbs: DataFrame, acquisitions: DataFrame) -> DataFrame:
    """Return one row per SMB, attributed to its first-touch ``channel`` and ``campaign``.

    Also adds the earliest acquisition's ``acquired_at``, the cost of all the SMB's acquisitions as
    ``total_cac``, and its ``cohort_month``.
    """
    first_acquisition = F.min(
        F.struct("acquired_at", "acquisition_id", "channel", "campaign")
    )
    attribution = (
        acquisitions.groupBy("smb_id")
        .agg(
            first_acquisition.alias("first"), total_amount("cac_usd").alias("total_cac")
        )
        .select(
            "smb_id",
            "first.channel",
            "first.campaign",
            "first.acquired_at",
            "total_cac",
        )
    )
    return smbs.join(attribution, "smb_id", "left").withColumns(
        {
            "total_cac": coalesce_zero("total_cac"),
            "cohort_month": month_of("enrolled_at"),
        }
    )


def with_smb_attributes(df: DataFrame, smbs: DataFrame, *attributes: str) -> DataFrame:
    """Left join SMB attributes on ``smb_id``, leaving them null for unknown SMBs."""
    return lookup(df, smbs.select("smb_id", *attributes), "smb_id")


def join_known_smbs(df: DataFrame, smbs: DataFrame, *attributes: str) -> DataFrame:
    """Inner join SMB attributes on ``smb_id``, dropping rows with an unknown SMB."""
    return lookup(df, smbs.select("smb_id", *attributes), "smb_id", how="inner")

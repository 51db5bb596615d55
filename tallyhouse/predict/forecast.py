"""Forecast daily captured GMV per industry from level, weekly seasonality and a damped trend.

Events are first aggregated to one row per industry and day; the model uses only those rows.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.cards import is_type
from tallyhouse.functions.numbers import safe_divide, total_amount
from tallyhouse.functions.times import day_of
from tallyhouse.operators.joins import union_by_name
from tallyhouse.params import DEFAULT_PARAMS, Params
from tallyhouse.warehouse.dimensions import industry_days, join_known_smbs

HORIZON_DAYS = 28

# Mean age, in days, of the exponentially weighted history used for level and seasonality.
LEVEL_AGE, PATTERN_AGE = 21, 63

# Trend damping factor: each day's increment is this fraction of the previous day's.
DAMPING = 0.99


def forecast_daily_gmv(
    events: DataFrame, smbs: DataFrame, first_day: date, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Return actual, forecast and seasonal naive GMV for the four weeks from ``first_day``.

    Neither forecast uses data from ``first_day`` onwards. Per-industry series are noisy, so the trend
    is pooled across industries, and seasonality averages the industry and pooled estimates.
    """
    start_date = min(params.calendar_start, first_day - timedelta(weeks=1))
    end_date = first_day + timedelta(days=HORIZON_DAYS - 1)
    captures = events.filter(is_type("captured") & (day_of("event_ts") <= end_date))
    amounts = join_known_smbs(captures, smbs, "industry").select(
        "industry", day_of("event_ts").alias("date_key"), "amount"
    )
    daily_gmv = (
        union_by_name([amounts, industry_days(smbs, start_date, end_date)])
        .groupBy("industry", "date_key")
        .agg(total_amount("amount").alias("actual_gmv"))
        .withColumns(
            {
                "ahead": F.datediff("date_key", F.lit(first_day)),
                "weekday": F.weekday("date_key"),
            }
        )
    )

    overall = Window.partitionBy()
    by_industry = Window.partitionBy("industry")
    by_weekday = Window.partitionBy("weekday")
    by_industry_weekday = Window.partitionBy("industry", "weekday")
    industry_seasonality = _ratio_or_one(
        _exponential_weighted_mean(by_industry_weekday),
        _exponential_weighted_mean(by_industry),
    )
    pooled_seasonality = _ratio_or_one(
        _exponential_weighted_mean(by_weekday), _exponential_weighted_mean(overall)
    )
    # For a linear trend, two weighted means differ by the slope times the difference in mean age.
    relative_growth = 1 - _ratio_or_one(
        _exponential_weighted_mean(overall),
        _exponential_weighted_mean(overall, LEVEL_AGE),
    )
    damped_days = (1 - F.pow(F.lit(DAMPING), F.col("ahead") + LEVEL_AGE)) / (
        1 - DAMPING
    )
    trend = 1 + relative_growth / (PATTERN_AGE - LEVEL_AGE) * damped_days
    forecast = (
        _exponential_weighted_mean(by_industry, LEVEL_AGE)
        * trend
        * (industry_seasonality + pooled_seasonality)
        / 2
    )
    last_week_gmv = F.when(
        F.col("ahead").between(-7, -1), F.col("actual_gmv").cast("double")
    )
    return daily_gmv.select(
        "industry",
        "date_key",
        "actual_gmv",
        F.greatest(forecast, F.lit(0.0)).alias("forecast_gmv"),
        F.max(last_week_gmv).over(by_industry_weekday).alias("repeated_week_gmv"),
    ).filter(F.col("date_key") >= first_day)


def compute_forecast_errors(forecast: DataFrame) -> DataFrame:
    """Return one row with the total absolute error of the forecast and the seasonal naive baseline."""
    return forecast.agg(
        *[
            F.sum(F.abs(F.col(f"{method}_gmv") - F.col("actual_gmv"))).alias(
                f"{method}_error"
            )
            for method in ("forecast", "repeated_week")
        ]
    )


def _exponential_weighted_mean(
    window: WindowSpec, mean_age: int = PATTERN_AGE
) -> Column:
    """Average past GMV with weights that decay weekly, so all weekdays are weighted equally."""
    weeks_ago = F.floor((-1 - F.col("ahead")) / 7)
    weight = F.when(weeks_ago >= 0, F.exp(-7 * weeks_ago / mean_age))
    return F.try_divide(
        F.sum(weight * F.col("actual_gmv")).over(window), F.sum(weight).over(window)
    )


def _ratio_or_one(numerator: Column, denominator: Column) -> Column:
    return F.when(denominator > 0, safe_divide(numerator, denominator)).otherwise(1.0)

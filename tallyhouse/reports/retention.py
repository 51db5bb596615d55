"""Reports on the retention mart."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import coalesce_false
from tallyhouse.params import DEFAULT_PARAMS, Params
from tallyhouse.warehouse.retention_mart import MONTH_OFFSET


def retention_matrix(
    retention: DataFrame, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Pivot to one row per cohort and one column per month. Cells with no mart row are null."""
    month_offsets = range(params.retention_matrix_months + 1)
    return retention.groupBy("cohort_month").agg(
        *_pivot_columns(month_offsets, "month_{}")
    )


def retention_at_offset(retention: DataFrame, offset: int) -> DataFrame:
    """Return cohort retention at a month offset, and the change from the nearest earlier cohort."""
    rate = F.col("retention_pct")
    change = rate - F.lag(rate).over(Window.orderBy("cohort_month"))
    return retention.filter(F.col(MONTH_OFFSET) == offset).select(
        "cohort_month",
        "smbs_enrolled",
        "smbs_active",
        rate,
        change.cast("decimal(5,2)").alias("change_points"),
    )


def check_retention_start(retention: DataFrame, definition: str) -> DataFrame:
    """Flag cohorts whose retention rises in month 1, a sign the definition undercounts month 0."""
    has_increased = coalesce_false(F.col("month_1_pct") > F.col("month_0_pct"))
    return (
        retention.groupBy(F.lit(definition).alias("definition"), "cohort_month")
        .agg(*_pivot_columns((0, 1), "month_{}_pct"))
        .withColumn("flagged", has_increased)
    )


def _pivot_columns(offsets: Iterable[int], name_template: str) -> list[Column]:
    return [
        F.max(F.when(F.col(MONTH_OFFSET) == offset, F.col("retention_pct"))).alias(
            name_template.format(offset)
        )
        for offset in offsets
    ]

"""Exact percentiles from value counts, without collecting a group's values in one task.

Each value occupies a range of zero-based ranks whose width is its count. The percentile at position
``p * (n - 1)`` is the weighted mean of the values over the unit rank interval starting there, which
is the standard linear interpolation between the two neighbouring values.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_null_safe

MEDIAN = Decimal("0.5")

# Two-level bucketing: near v, a slice holds about sqrt(v) / 11 integers and a band as many slices
# (26,000 for a day in microseconds). The full 64-bit integer range spans about 13,000 bands.
SLICES_PER_ROOT, BANDS_PER_LOG_UNIT = 23, 256

_FIRST_RANK = "_first_rank"
_END_RANK = "_end_rank"
_GROUP_SIZE = "_group_size"


def with_ranks(
    counts: DataFrame, keys: Sequence[str], value: str, count: str
) -> DataFrame:
    """Add the rank columns that ``percentile`` needs to value counts. Null values occupy no ranks.

    Each group is processed in a single task, so use this for values with a small range, like days.
    """
    group_window = Window.partitionBy(*keys)
    cumulative_window = group_window.orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rank_width = F.when(F.isnotnull(value), F.col(count)).otherwise(0)
    end_rank = F.sum(rank_width).over(cumulative_window)
    return counts.withColumns(
        {
            _FIRST_RANK: end_rank - rank_width,
            _END_RANK: end_rank,
            _GROUP_SIZE: F.sum(rank_width).over(group_window),
        }
    )


def percentile(value: str, share: Decimal) -> Column:
    """Aggregate ``with_ranks`` output to a percentile, or null if there are no values.

    The result is an exact decimal for integer values.
    """
    return F.sum(F.col(value) * _interpolation_weight(share))


def exact_percentiles(
    counts: DataFrame,
    keys: Sequence[str],
    value: str,
    count: str,
    quantiles: Mapping[str, Decimal],
) -> DataFrame:
    """Return one row per group with non-null values, and one column per named quantile.

    ``counts`` has one row per group and integer value. Band totals identify the bands containing
    the target ranks, slice totals identify the slices within them, and only those are sorted.
    The slice width bounds the rows per task, however skewed the values are.
    """
    signed_sqrt = F.signum(value) * F.sqrt(F.abs(F.col(value).cast("double")))
    band = F.floor(F.signum("_slice") * F.log1p(F.abs("_slice")) * BANDS_PER_LOG_UNIT)
    values_df = counts.filter(F.isnotnull(value)).select(
        *keys, F.floor(signed_sqrt * SLICES_PER_ROOT).alias("_slice"), value, count
    )
    total_count = F.sum(count).alias(count)
    slices_df = (
        values_df.groupBy(*keys, "_slice").agg(total_count).withColumn("_band", band)
    )
    bands_df = slices_df.groupBy(*keys, "_band").agg(total_count)

    def refine_ranks(
        ranked_df: DataFrame, bucket_col: str, detail_df: DataFrame, order_col: str
    ) -> DataFrame:
        """Rank the finer-grained rows of the buckets that contain a target rank."""
        target_buckets_df = ranked_df.filter(
            sum(_interpolation_weight(q) for q in quantiles.values()) > 0
        ).select(
            *keys,
            bucket_col,
            F.col(_FIRST_RANK).alias("_below"),
            F.col(_GROUP_SIZE).alias("_all"),
        )
        matched_df = join_null_safe(detail_df, target_buckets_df, [*keys, bucket_col])
        group_ranks = {
            rank_col: F.col(rank_col) + F.col("_below")
            for rank_col in (_FIRST_RANK, _END_RANK)
        }
        return with_ranks(
            matched_df, [*keys, bucket_col], order_col, count
        ).withColumns(group_ranks | {_GROUP_SIZE: F.col("_all")})

    ranked_slices_df = refine_ranks(
        with_ranks(bands_df, keys, "_band", count), "_band", slices_df, "_slice"
    )
    return (
        refine_ranks(ranked_slices_df, "_slice", values_df, value)
        .groupBy(*keys)
        .agg(*[percentile(value, q).alias(name) for name, q in quantiles.items()])
    )


def _interpolation_weight(share: Decimal) -> Column:
    """Return the row's overlap with the unit rank interval starting at the quantile's position."""
    position = f"({_GROUP_SIZE} - 1) * {share:f}"
    overlap = (
        f"least({_END_RANK}, {position} + 1) - greatest({_FIRST_RANK}, {position})"
    )
    return F.expr(f"CAST(greatest({overlap}, 0) AS DECIMAL(7, 6))")

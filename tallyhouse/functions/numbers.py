"""Sum and ratio helpers. Money stays decimal, and ratios are rounded once from the exact value."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TOTAL_TYPE = "decimal(22,2)"
FEE_TOTAL_TYPE = "decimal(22,4)"

# 2^14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def coalesce_false(flag: Column | str) -> Column:
    return F.coalesce(flag, F.lit(False))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return coalesce_zero(F.sum(value))


def total_amount(amount: Column | str) -> Column:
    return total(amount).cast(AMOUNT_TOTAL_TYPE)


def total_fee(fee: Column | str) -> Column:
    return total(fee).cast(FEE_TOTAL_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles without rounding, returning null on division by zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(numerator: Column, denominator: Column) -> Column:
    return safe_divide(numerator * 100, denominator)


def rounded_ratio(
    numerator: Column, denominator: Column, precision: int, places: int = 2
) -> Column:
    """Divide two exact numerics, rounding half away from zero. Return null on division by zero.

    Decimal division would round at its own scale first, and this double rounding could turn
    0.0049999996 into 0.01. Integer division truncates the quotient after one guard digit, which is
    enough to round exactly.
    """
    guard_scale = places + 1
    divisor = F.when(denominator != 0, denominator)
    truncated = F.call_function(
        "div", numerator * F.lit(Decimal(10**guard_scale)), divisor
    )
    return (truncated * F.lit(Decimal(1).scaleb(-guard_scale))).cast(
        f"decimal({precision},{places})"
    )


def rounded_percent(
    numerator: Column, denominator: Column, precision: int = 5, places: int = 2
) -> Column:
    return rounded_ratio(numerator * 100, denominator, precision, places)


def distinct_sketch(column: str) -> Column:
    """Aggregate function: build a mergeable HyperLogLog sketch of a column's non-null values.

    Values are hashed first because the sketch supports few data types and ignores empty strings.
    """
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), HLL_LG_CONFIG_K
    )

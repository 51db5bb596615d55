import math
import random
from datetime import timedelta
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from tallyhouse.functions.numbers import rounded_ratio
from tallyhouse.functions.times import days_between, floor_time, hours_between
from tests.support.results import shown
from tests.support.rows import create_df

TIMESTAMP_PAIR_SCHEMA = "a timestamp_ntz, b timestamp_ntz"


def test_rounded_ratio_rounds_exact_quotient_half_away_from_zero(spark):
    rng = random.Random(0)
    pairs = [
        (rng.randint(-2_000, 2_000), rng.choice([-8, 3, 7, 200, 1_000]))
        for _ in range(500)
    ]
    pairs += [(49_999_999_996, 10**13), (1_005, 1_000), (-1_005, 1_000)]
    df = create_df(spark, "n decimal(38,4), d long", pairs)

    for n, d, actual in df.withColumn(
        "q", rounded_ratio(F.col("n"), F.col("d"), 22)
    ).collect():
        exact = Fraction(n) / d
        cents = math.floor(abs(exact) * 100 + Fraction(1, 2))
        assert actual == Decimal(cents if exact > 0 else -cents) / 100


def test_rounded_ratio_returns_null_for_zero_divisor_or_null_input(spark):
    df = create_df(spark, "n long, d long", [(1, 0), (1, None), (None, 1)])
    assert shown(df.select(rounded_ratio(F.col("n"), F.col("d"), 5))) == ["None"] * 3


def test_time_functions_ignore_session_timezone_dst(spark):
    df = create_df(
        spark, TIMESTAMP_PAIR_SCHEMA, [("2025-03-09 02:40", "2025-03-09 12:10")]
    )
    result = df.select(
        hours_between("a", "b"), floor_time("a", timedelta(minutes=15))
    ).first()
    assert tuple(map(str, result)) == ("9.5", "2025-03-09 02:30:00")


def test_floor_time_rounds_down_pre_epoch_timestamps(spark):
    df = create_df(spark, "a timestamp_ntz", [("1969-12-31 23:59:59.5",)])
    assert (
        str(df.select(floor_time("a", timedelta(hours=1))).first()[0])
        == "1969-12-31 23:00:00"
    )


def test_days_between_counts_calendar_days(spark):
    df = create_df(
        spark, TIMESTAMP_PAIR_SCHEMA, [("2025-01-01 23:59", "2025-01-02 00:01")]
    )
    assert df.select(days_between("a", "b"), days_between("b", "a")).first() == (1, -1)

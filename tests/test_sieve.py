"""Bloom filtering must produce no false negatives, regardless of the false positive rate."""

import pytest

from tallyhouse.operators import sieve
from tallyhouse.operators.joins import flag_listed
from tallyhouse.plans.comparison import without_common_rows
from tests.support.results import shown
from tests.support.rows import create_df

ROWS = {None: 0} | {f"k{n}": n for n in range(500)}


@pytest.fixture
def table(spark):
    return lambda values: create_df(spark, "key string, v int", values.items())


@pytest.mark.parametrize("words", [1, sieve.WORDS])
def test_no_rows_are_lost_when_filter_is_saturated(table, monkeypatch, words):
    monkeypatch.setattr(sieve, "WORDS", words)
    df = table(ROWS)
    keys_df = table(ROWS).filter("v < 30")
    candidates, non_matches = map(shown, sieve.split(df, keys_df, ["key"]))

    assert set(candidates) >= set(shown(keys_df)) and (len(candidates) > 31) == (
        words == 1
    )
    assert sorted(candidates + non_matches) == sorted(shown(df))
    args = df, keys_df, "key", "listed"
    assert shown(sieve.flag_few(*args)) == shown(flag_listed(*args))


def test_comparison_keeps_all_rows_when_non_candidate_row_differs(table):
    def drop_common_rows(changes):
        return without_common_rows(
            table(ROWS), table(ROWS | changes), table({"k1": 0}), ["key"]
        )

    assert list(map(shown, drop_common_rows({"k1": None}))) == [["k1 1"], ["k1 None"]]
    assert [df.count() for df in drop_common_rows({"k1": None, "k2": None})] == [
        501,
        501,
    ]

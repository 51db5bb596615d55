"""Check the generic operators against brute-force results on hot, null and low-frequency keys."""

import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import groupby, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import joins, ordering
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import diff_by_key, flag_key_exists, lookup
from tallyhouse.operators.percentiles import exact_percentiles
from tests.support.results import assert_same_rows, shown
from tests.support.rows import create_df


@pytest.fixture(scope="module")
def skewed():
    """Return (key, time, id, value) rows. About half of the hot key's rows share the same time."""
    rng = random.Random(3)
    keys = (
        ["hot"] * 1_500
        + [None] * 700
        + [f"k{rng.randrange(400)}" for _ in range(1_800)]
    )
    rng.shuffle(keys)
    return [
        (
            key,
            rng.choice([50, rng.randrange(100)]),
            n,
            rng.choice([None, rng.randint(-99, 99)]),
        )
        for n, key in enumerate(keys)
    ]


@pytest.fixture(scope="module")
def skewed_rows(spark, skewed):
    return create_df(spark, "key string, time int, id int, value int", skewed)


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_sequential_scan(skewed, skewed_rows, keys):
    value = F.col("value")
    result = ordering.order_rows(skewed_rows, ["time", "id"], keys).with_running(
        number=ordering.row_number(),
        total=ordering.running_sum(value),
        low=ordering.running_min(value),
        high=ordering.running_max(value),
        before=ordering.previous_row("value"),
    )

    def get_group_key(row):
        return str(row[0]) if keys else ""

    expected = []
    for _, rows in groupby(
        sorted(skewed, key=lambda row: (get_group_key(row), row[1:3])), get_group_key
    ):
        seen, previous = [], None
        for row_number, row in enumerate(rows, 1):
            seen += [row[3]] if row[3] is not None else []
            min_max = min(seen, default=None), max(seen, default=None)
            expected.append((*row, row_number, sum(seen), *min_max, previous))
            previous = (row[3],)
    assert_same_rows(result.rows().collect(), expected)


def test_with_running_calls_can_be_chained(skewed, skewed_rows):
    time_changed = ~F.col("time").eqNullSafe(F.col("before.time"))
    runs_df = (
        ordering.order_rows(skewed_rows, ["time", "id"], ["key"])
        .with_running(before=ordering.previous_row("time"))
        .with_running(run=ordering.running_sum(time_changed.cast("int")))
        .rows()
    )
    distinct_time_counts = Counter(key for key, _ in {row[:2] for row in skewed})
    assert dict(runs_df.groupBy("key").max("run").collect()) == distinct_time_counts


def test_hot_key_is_split_into_small_slices_despite_tied_times(skewed, skewed_rows):
    slice_sizes_df = ordering.order_rows(skewed_rows, ["time", "id"], ["key"]).pieces(
        F.count("*").alias("n")
    )
    assert slice_sizes_df.agg(F.max("n")).first()[0] < len(skewed) / 10


def test_percentiles_interpolate_exactly(spark):
    rng = random.Random(5)
    groups = {
        "wide": [
            int(rng.lognormvariate(20, 4)) * rng.choice([1, 1, -1])
            for _ in range(3_000)
        ],
        "narrow": [10**12 + rng.randrange(50) for _ in range(1_001)],
        "two": [-3, 10**15],
        "zeros": [0, 0, 0],
        None: [7],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    rows.append(("empty", None))
    counts_df = create_df(spark, "key string, v long", rows).groupBy("key", "v").count()
    quantiles = {f"p{n}": Decimal(n) / 100 for n in (0, 50, 90, 99, 100)}

    expected = [
        (key, *np.percentile(values, [0, 50, 90, 99, 100]).tolist())
        for key, values in groups.items()
    ]
    result_df = exact_percentiles(counts_df, ["key"], "v", "count", quantiles)
    assert_same_rows(
        [(key, *map(float, rest)) for key, *rest in result_df.collect()], expected
    )


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = [f"c{n:04d}" for n in range(300)]
    spokes = [f"s{n}" for n in range(200)]
    edges = [*pairwise(chain), *[("hub", spoke) for spoke in spokes]]
    edges += [("x", "y"), ("y", "x"), ("loop", "loop"), ("half", None)]

    nodes_by_component = defaultdict(set)
    components_df = connected_components(create_df(spark, "a string, b string", edges))
    for node, component in components_df.collect():
        nodes_by_component[component].add(node)

    assert sorted(nodes_by_component.values(), key=len) == [
        {"x", "y"},
        {"hub", *spokes},
        set(chain),
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_lookup_does_not_match_null_join_keys(spark):
    df = create_df(spark, "key string", [("a",), ("",), (None,)])
    lookup_df = create_df(spark, "key string, v int", [("a", 1), (None, 2)])
    assert shown(lookup(df, lookup_df, "key")) == [" None", "a 1", "None None"]


def test_flag_key_exists_does_not_duplicate_rows(spark):
    df = create_df(spark, "key string", [("a",), ("a",), ("b",), (None,)])
    large_df = create_df(spark, "key string", [("a",), ("a",), (None,)])
    flagged_df = flag_key_exists(df, large_df, "key", "found")
    assert shown(flagged_df) == ["a True", "a True", "b False", "None False"]


def test_filter_by_keys_is_null_safe_and_does_not_duplicate_rows(spark):
    keys = [(None,), *[(f"k{n}",) for n in range(3_000)]]
    df = create_df(spark, "key string", keys)
    keys_df = create_df(spark, "key string", keys[:200] * 2)
    assert_same_rows(joins.filter_by_keys(df, keys_df, "key").collect(), keys[:200])


def test_diff_by_key_is_null_safe(spark):
    schema = "key string, v int"
    before_df = create_df(spark, schema, [("same", None), ("gone", 1), (None, 1)])
    after_df = create_df(spark, schema, [("same", None), ("new", 2), (None, None)])
    changes_df = diff_by_key(before_df, after_df, ["key"])
    expected = ["gone 1 None", "new None 2", "None 1 None"]
    assert shown(changes_df, "key", "before.v", "after.v") == expected


@pytest.mark.parametrize("hot_rows", [0, 2_000])
def test_order_rows_scales_partition_count_with_input_size(
    spark, monkeypatch, hot_rows
):
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 200, raising=False)
    key = F.when(F.col("id") >= hot_rows, F.floor(F.col("id") / 4))
    ordered = ordering.order_rows(
        spark.range(10_000).withColumn("key", key), ["id"], ["key"]
    )
    numbered_df = ordered.with_running(number=ordering.row_number()).rows()
    rows = numbered_df.withColumn("task", F.spark_partition_id()).collect()

    expected = [(n, n + 1 if n < hot_rows else n % 4 + 1) for n in range(10_000)]
    assert sorted((row.id, row.number) for row in rows) == expected
    assert max(Counter(row.task for row in rows).values()) < 1_000

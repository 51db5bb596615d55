from collections import Counter, defaultdict

import pytest

from tallyhouse.llm.sharding import assign_shards, find_moved_records, write_shards
from tests.llm.corpus import documents, edge_case_rows, with_conflicting_columns
from tests.support.results import assert_same_rows, physical_plan

NUM_ROWS = 20_000


@pytest.fixture(scope="module")
def ids(spark):
    return spark.range(NUM_ROWS).toDF("doc_id")


def assert_contiguous_positions(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights_and_slots_are_contiguous(ids):
    assigned_df = assign_shards(ids, [1, 0, 3, 6])
    rows = assigned_df.collect()
    fractions = {
        shard: count / NUM_ROWS
        for shard, count in Counter(r.shard for r in rows).items()
    }
    assert fractions == pytest.approx({0: 0.1, 2: 0.3, 3: 0.6}, abs=0.012)
    assert_contiguous_positions(rows)
    assert "Python" not in physical_plan(assigned_df)


def test_adding_shard_moves_proportional_share_only_to_new_shard(ids):
    moves = find_moved_records(ids, [1, 2, 1], [1, 2, 1, 1]).collect()
    assert {move.to_shard for move in moves} == {3}
    assert len(moves) / NUM_ROWS == pytest.approx(1 / 5, abs=0.012)


def test_removing_shard_moves_only_its_records(ids):
    assert {
        move.from_shard
        for move in find_moved_records(ids, [1, 2, 1], [1, 0, 1]).collect()
    } == {1}


def test_assignment_is_independent_of_partitioning_and_integer_type(spark, ids):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    int_ids_df = (
        other_session.range(NUM_ROWS).selectExpr("int(id) AS doc_id").repartition(5)
    )
    assert_same_rows(
        assign_shards(int_ids_df, [1, 2]).collect(),
        assign_shards(ids, [1, 2]).collect(),
    )


def test_edge_case_rows_are_assigned_slots_and_keep_their_columns(spark):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    assigned_df = assign_shards(docs.selectExpr("*", "'stale' AS shard"), [1, 1, 1])
    rows = assigned_df.collect()
    assert_contiguous_positions(rows)
    assert len({row.shard for row in rows if row.doc_id is None}) == 1
    assert_same_rows(assigned_df.drop("shard", "slot").collect(), docs.collect())


def test_hot_key_stays_in_one_shard_but_is_numbered_across_buckets(ids):
    skewed_df = ids.selectExpr("doc_id", "if(doc_id % 3 = 0, 0, doc_id) AS site")
    rows = assign_shards(skewed_df, [1, 1], "site", spread_by=["doc_id"]).collect()
    hot_key_rows = [row for row in rows if row.site == 0]
    assert_contiguous_positions(rows)
    assert len({row.shard for row in hot_key_rows}) == 1
    assert max(row.slot for row in hot_key_rows) - min(
        row.slot for row in hot_key_rows
    ) > 1.5 * len(hot_key_rows)


def test_write_shards_round_trip(spark, ids, out):
    write_shards(ids, out, [1, 1])
    written_df = spark.read.parquet(out).select("doc_id", "shard", "slot")
    assert_same_rows(written_df.collect(), assign_shards(ids, [1, 1]).collect())


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1]])
def test_rejects_invalid_weights(ids, weights):
    with pytest.raises(ValueError, match="weights"):
        assign_shards(ids, weights)

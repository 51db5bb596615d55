from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.joins import union_by_name
from tallyhouse.sources.journal import ConcurrentWriteError, CommitLog
from tallyhouse.sources.tables import (
    DuplicateKeyError,
    StoredTable,
    assign_partition,
    build_tombstones,
)
from tests.support.faults import stopped_at
from tests.support.results import physical_plan, shown
from tests.support.rows import create_df


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_df(spark, "key string, v int", pairs)


def test_failed_write_preserves_previous_version(spark, rows, out):
    StoredTable(spark, out).replace(rows(("a", 1)))
    with pytest.raises(Exception, match="broken row"):
        StoredTable(spark, out).replace(
            spark.range(3).filter(F.raise_error("broken row").isNull())
        )
    with stopped_at("out", entry=2):
        StoredTable(spark, out).replace(rows(("b", 2)))

    assert shown(StoredTable(spark, out).read()) == ["a 1"]


def test_replace_rejects_duplicate_keys(spark, rows, out):
    table = StoredTable(spark, out)
    table.replace(rows(("a", 1)), unique=["key"])
    with pytest.raises(DuplicateKeyError):
        table.replace(rows((None, 1), (None, 2)), unique=["key"])
    assert shown(StoredTable(spark, out).read()) == ["a 1"]


def test_table_can_be_overwritten_with_rows_read_from_it(spark, rows, out):
    table = StoredTable(spark, out)
    table.replace(rows(("a", 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("v", F.col("v") + 1))
    assert (shown(snapshot_df), shown(table.read())) == (["a 1"], ["a 2"])


def test_partition_write_is_idempotent_and_empty_partition_adds_no_rows(
    spark, rows, out
):
    table = StoredTable(spark, out)
    for partition, df in [
        ("x", rows(("a", 1))),
        ("y", rows(("b", 2))),
        ("y", rows(("b", 2))),
    ]:
        table.put(partition, df)
    table.put("z", rows())
    assert shown(table.read()) == ["a 1", "b 2"]


def test_date_partitions_are_overwritten_independently(spark, out):
    def create_monthly_df(*values):
        df = create_df(
            spark, "day date, v int", [(date(2025, m, 1), v) for m, v in values]
        )
        return assign_partition(df, F.col("day")).drop("day")

    table = StoredTable(spark, out)
    table.put_parts(create_monthly_df((1, 1), (2, 2), (3, 3)))
    january_partition = table.parts["2025-01-01"]

    table.put_parts(create_monthly_df((2, 9)), drop=["2025-03-01"])

    assert shown(table.read()) == ["1", "9"]
    assert table.parts["2025-01-01"] == january_partition


def test_upsert_moves_and_deletes_keys_without_touching_other_partitions(
    spark, rows, out
):
    def create_partition_df(partition, *pairs):
        return assign_partition(rows(*pairs), F.lit(partition))

    table = StoredTable(spark, out)
    initial_df = create_partition_df(
        "a", ("kept", 0), ("gone", 0), ("moved", 0), (None, 0)
    )
    table.replace(union_by_name([initial_df, create_partition_df(None, ("apart", 0))]))
    tombstones_df = build_tombstones(
        rows(("gone", 0), ("moved", 0)), ["key"], F.lit(["a", "never"])
    )
    table.upsert(
        union_by_name([create_partition_df("b", ("moved", 0)), tombstones_df]), ["key"]
    )
    for version in (1, 2):
        table.upsert(
            create_partition_df("a", (None, version), ("new", version)),
            ["key"],
            step=version,
        )

    expected = ["apart 0", "kept 0", "moved 0", "new 2", "None 2"]
    assert shown(StoredTable(spark, out).read()) == expected
    assert shown(table.read(["b"])) == ["moved 0"]
    assert shown(table.net_changes(["key"]), "key") == ["gone", "new", "None"]
    assert (table.changed_parts(), table.notes) == (["a", "b"], {"step": 2})
    assert "Exchange" not in physical_plan(table.read())


def test_reading_unpublished_table_raises(spark, out):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, out).read()


def test_commit_log_finds_latest_entry(spark, out):
    for version in range(20):
        commit_log = CommitLog(spark, out)
        assert commit_log.latest == ({"n": version - 1} if version else None)
        commit_log.add({"n": version})


def test_commit_log_rejects_concurrent_write(spark, out):
    first_writer = CommitLog(spark, out)
    second_writer = CommitLog(spark, out)
    first_writer.add({"by": "first"})
    with pytest.raises(ConcurrentWriteError):
        second_writer.add({"by": "second"})
    assert CommitLog(spark, out).latest == {"by": "first"}

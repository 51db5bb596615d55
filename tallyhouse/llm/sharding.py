"""Shard records by weighted rendezvous hashing: each record goes to its highest-scoring shard.

See Thaler and Ravishankar (1998), and Schindelhauer and Schomaker (2005) for the weighting. A score
depends only on the record's key and the shard's index and weight. Adding a shard therefore moves
records only into that shard, removing one moves only its own records, and shard sizes are
proportional to the weights.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import pack_rows
from tallyhouse.llm.expressions import evaluate_once
from tallyhouse.session import get_shuffle_partitions

SLICES_PER_PARTITION = 16


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Return the index in ``weights`` of the highest-scoring shard for ``key``.

    A weight of 0 disables a shard without renumbering the others. Keys are hashed as strings, so
    changing their integer type moves no records. Null is treated like any other key.
    """
    if not weights or min(weights) < 0 or max(weights) == 0:
        raise ValueError("shard weights must not be negative, and one must be positive")
    string_key = key.cast("string")

    def score_shard(weight: Column, shard: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(string_key, shard), 12) + 0.5
        ) / 2.0**52
        return F.struct((-weight / F.log(uniform)).alias("bid"), shard.alias("shard"))

    return F.array_max(
        F.transform(F.lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(
    df: DataFrame,
    weights: Sequence[float],
    key: str = "doc_id",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Add or replace each row's ``shard`` and ``slot``, its gapless 0-based index in that shard.

    Slots are ordered by a hash of the key and ``spread_by``, giving a deterministic pseudorandom
    order. To avoid sorting a whole shard in one task, its hash range is split into slices, and a
    first pass over those columns computes each slice's row offset. Use ``spread_by`` to salt a hot
    key with additional columns.

    Rows with the same key, including null, share a shard; duplicate rows get adjacent slots. Other
    columns pass through unchanged, and empty input returns no rows.
    """
    shard = rendezvous_shard(F.col(key), weights)
    n_slices = math.ceil(
        SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession) / len(weights)
    )
    sort_hash = F.shiftrightunsigned(
        F.xxhash64(F.col(key).cast("string"), *spread_by), 1
    )
    sliced_df = pack_rows(
        df,
        F.col(key).alias("key"),
        sort_hash.alias("place"),
        F.floor(sort_hash / 2.0**63 * n_slices).alias("slice"),
        evaluate_once(shard, "shard"),
    )
    shard_window = Window.partitionBy("shard").orderBy("slice")
    # One row per shard and slice, so the size is bounded by configuration, not by data volume.
    offsets_df = (
        sliced_df.groupBy("shard", "slice")
        .count()
        .select(
            "shard",
            "slice",
            (F.sum("count").over(shard_window) - F.col("count")).alias("offset"),
        )
    )
    slice_window = Window.partitionBy("shard", "slice").orderBy("place", "key")
    slot = F.col("offset") + F.row_number().over(slice_window) - 1
    output_row = F.col("row").withField("shard", F.col("shard")).withField("slot", slot)
    joined_df = sliced_df.join(F.broadcast(offsets_df), ["shard", "slice"])
    return joined_df.select(output_row.alias("row")).select("row.*")


def find_moved_records(
    df: DataFrame,
    old_weights: Sequence[float],
    new_weights: Sequence[float],
    key: str = "doc_id",
) -> DataFrame:
    """Return the key, ``from_shard`` and ``to_shard`` of each record that resharding would move."""
    return df.select(
        key,
        rendezvous_shard(F.col(key), old_weights).alias("from_shard"),
        rendezvous_shard(F.col(key), new_weights).alias("to_shard"),
    ).filter("from_shard != to_shard")


def write_shards(
    df: DataFrame, path: str, weights: Sequence[float], key: str = "doc_id"
) -> None:
    """Write a new Parquet dataset partitioned by shard, with each file sorted by slot."""
    sharded_df = assign_shards(df, weights, key).sortWithinPartitions("shard", "slot")
    sharded_df.write.partitionBy("shard").parquet(path)

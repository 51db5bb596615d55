"""Pairwise comparison within arbitrarily large groups, using blocks that fit in a single task."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup


def assign_block_pairs(members: DataFrame, block_weight: float) -> DataFrame:
    """Replicate each member to every block pair (``meeting``) of its block, including self-pairs.

    ``members`` has the columns ``group``, ``vertex``, ``weight`` and ``settled``. A group's settled
    members are already known to be connected and need not be compared with each other, so the cost
    of a cluster of near-duplicates is linear in its size. Every other pair of members appears in
    exactly one block pair where their ``side`` values sum to 0.
    """

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("weight")).otherwise(0)) / block_weight
        )

    is_settled = F.col("settled")
    n_open = F.col("n_open")
    n_settled = F.col("n_settled")
    block_counts = (
        members.groupBy("group")
        .agg(
            count_blocks(~is_settled).alias("n_open"),
            count_blocks(is_settled).alias("n_settled"),
            F.count("*").alias("members"),
        )
        .filter("n_open > 0 AND members > 1")
    )
    member_hash = F.xxhash64("vertex", "group")
    block = F.when(is_settled, n_open + F.pmod(member_hash, n_settled)).otherwise(
        F.pmod(member_hash, n_open)
    )
    partner_blocks = F.sequence(
        F.lit(0), F.when(is_settled, n_open).otherwise(n_open + n_settled) - 1
    )
    block_pair = F.least("block", "partner"), F.greatest("block", "partner")
    return (
        lookup(members, block_counts, "group", how="inner")
        .select(
            *members.columns,
            block.alias("block"),
            F.explode(partner_blocks).alias("partner")
        )
        .withColumn("meeting", F.xxhash64("group", *block_pair))
        .withColumn("side", F.signum(F.col("block") - F.col("partner")).cast("int"))
        .drop("block", "partner")
    )


def mode_by_key(df: DataFrame, key: str, value_col: str, output_col: str) -> DataFrame:
    """Return the most frequent value per key as ``output_col``. Ties go to the largest value."""
    value_counts = df.groupBy(key, value_col).count()
    return value_counts.groupBy(key).agg(
        F.max(F.struct("count", value_col))[value_col].alias(output_col)
    )


def find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index reachable from each vertex of a symmetric adjacency matrix.

    One edge to this root replaces all of a vertex's edges, so no task emits all pairs of a group.
    """
    roots = np.arange(len(adjacency), dtype=np.int32)
    while True:
        new_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if (new_roots == roots).all():
            return roots
        roots = new_roots[new_roots]

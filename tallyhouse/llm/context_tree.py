"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) from byte n-gram counts.

A byte is encoded as eight binary decisions. Each of the 255 possible decisions has its own context
tree over the preceding bytes, most recent first. A node's Krichevsky-Trofimov estimate is mixed
equally with the product of its children, which averages over every pruning of the tree.

The estimates depend only on counts, not on order. Weighted probabilities are therefore computed
bottom-up with one aggregation per level, and predictions are mixed top-down with one join per
level. A node has at most 256 children, so there are no hot keys regardless of corpus size or skew.

An n-gram packs a byte and its context into one integer, with the predicted byte most significant
and the oldest context byte least significant. A node packs a decision and its context the same way,
so its parent is ``node >> 8``.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import scratch_table

MAX_DEPTH = 6


def compute_gram_log_probs(ngrams: DataFrame, depth: int) -> DataFrame:
    """Add ``log10``, the log probability of the byte given its context, for each n-gram ``key``.

    ``learned`` is the n-gram's count in the training data, or 0 if it only needs to be scored.
    """
    byte_with_sentinel = f"(256 | shiftright(key, {8 * depth}))"
    decisions = ngrams.withColumn(
        "later_bits", F.expr("explode(sequence(0, 7))")
    ).selectExpr(
        "key",
        "learned",
        f"shiftright({byte_with_sentinel}, later_bits) & 1 AS bit",
        f"shiftleft(shiftright({byte_with_sentinel}, later_bits + 1), {8 * depth}) | key % {256**depth}"
        " AS node",
    )
    leaves = decisions.groupBy("node").agg(
        F.expr("sum(learned * (1 - bit)) AS zeros"),
        F.expr("sum(learned * bit) AS ones"),
    )
    levels = [
        scratch_table(leaves).withColumns(
            {"weighted": _log_kt_estimate(), "share": F.lit(1.0)}
        )
    ]
    for _ in range(depth):
        levels.append(scratch_table(_aggregate_parent_level(levels[-1])))

    bit_prob = F.when(F.col("bit") == 1, F.col("of_one")).otherwise(F.col("of_zero"))
    decisions_by_key = decisions.join(
        _compute_leaf_probabilities(levels[::-1]), "node"
    ).groupBy("key")
    return ngrams.join(
        decisions_by_key.agg(F.sum(F.log10(bit_prob)).alias("log10")), "key"
    )


def _aggregate_parent_level(level: DataFrame) -> DataFrame:
    """Aggregate nodes into their parents and compute each parent's ``weighted`` log probability.

    ``share`` is the posterior probability of stopping at a node rather than using its children.
    """
    parents = level.groupBy(F.shiftright("node", 8).alias("node")).agg(
        *[F.sum(name).alias(name) for name in ("zeros", "ones", "weighted")]
    )
    log_kt = F.col("own")
    log_children = F.col("weighted")
    log_sum = F.greatest(log_kt, log_children) + F.log1p(
        F.exp(-F.abs(log_kt - log_children))
    )
    mixture_cols = {"weighted": log_sum - math.log(2), "share": F.exp(log_kt - log_sum)}
    return (
        parents.withColumn("own", _log_kt_estimate())
        .withColumns(mixture_cols)
        .drop("own")
    )


def _compute_leaf_probabilities(levels: list[DataFrame]) -> DataFrame:
    """Compute each leaf's bit probabilities, ``of_zero`` and ``of_one``.

    ``rest`` is the mixture weight remaining for a node's descendants.
    """

    def add_level_estimates(nodes: DataFrame) -> DataFrame:
        return nodes.selectExpr(
            "node",
            "of_zero + rest * share * (zeros + 0.5D) / (zeros + ones + 1) AS of_zero",
            "of_one + rest * share * (ones + 0.5D) / (zeros + ones + 1) AS of_one",
            "rest * (1 - share) AS rest",
        )

    probs = add_level_estimates(
        levels[0].selectExpr("*", "0D AS of_zero", "0D AS of_one", "1D AS rest")
    )
    for level in levels[1:]:
        parents = probs.withColumnRenamed("node", "parent")
        probs = add_level_estimates(
            level.join(parents, F.shiftright("node", 8) == F.col("parent"))
        )
    return probs


def _log_kt_estimate() -> Column:
    """Return the Krichevsky-Trofimov log probability of a node's ``zeros`` and ``ones`` counts."""
    zeros, ones = F.col("zeros"), F.col("ones")
    log_beta = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
    )
    return log_beta - math.log(math.pi)


def _log_gamma(x: Column) -> Column:
    """Compute log-gamma for positive multiples of 0.5: by lookup below 64, else Stirling's series."""
    table_literals = ", ".join(f"{math.lgamma(i / 2)}D" for i in range(1, 128))
    lookup_table = F.expr(f"array({table_literals})")
    stirling = (
        (x - 0.5) * F.log(x)
        - x
        + math.log(math.tau) / 2
        + (1 - 1 / (30 * x * x)) / (12 * x)
    )
    return F.when(x < 64, F.element_at(lookup_table, (2 * x).cast("int"))).otherwise(
        stirling
    )

"""Bloom filter pre-filtering of a large table by a small set of keys, ahead of any shuffle.

The filter is a broadcast table of at most ``WORDS`` rows and has no false negatives. The false
positive rate is about 1% at five million keys and rises beyond that, so follow it with an exact
check wherever false positives matter.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import coalesce_false
from tallyhouse.operators.joins import flag_listed, union_by_name
from tallyhouse.session import scratch_table

WORDS, BITS_PER_KEY = 2**20, 4


def flag_candidate_matches(
    rows: DataFrame, wanted: DataFrame, key: Sequence[str], flag: str
) -> DataFrame:
    """Add a boolean ``flag`` that is false only if the row's key is absent from ``wanted``.

    Matching is null-safe. Key types must be the same on both sides. Equal keys get equal flags.
    """
    hash_expr = f"xxhash64({', '.join(f'`{name}`' for name in key)})"
    bit_positions = [
        f"int(shiftright({hash_expr}, {58 - 6 * n}) & 63)" for n in range(BITS_PER_KEY)
    ]
    bit_mask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    word_index = F.expr(f"{hash_expr} & {WORDS - 1}")
    bloom_filter_df = wanted.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    return (
        rows.join(F.broadcast(bloom_filter_df), word_index == F.col("_word"), "left")
        .withColumn(
            flag, coalesce_false(F.col("_bits").bitwiseAND(bit_mask) == bit_mask)
        )
        .drop("_word", "_bits")
    )


def prefilter_by_keys(
    rows: DataFrame, wanted: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return all rows whose key is in ``wanted``, plus a few false positives."""
    return (
        flag_candidate_matches(rows, wanted, key, "_passed")
        .filter("_passed")
        .drop("_passed")
    )


def split(
    rows: DataFrame, wanted: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that ``prefilter_by_keys`` keeps and the rest."""
    flagged_df = flag_candidate_matches(rows, wanted, key, "_passed")
    is_candidate = F.col("_passed")
    return flagged_df.filter(is_candidate).drop("_passed"), flagged_df.filter(
        ~is_candidate
    ).drop("_passed")


def flag_few(rows: DataFrame, listing: DataFrame, key: str, flag: str) -> DataFrame:
    """Apply ``flag_listed`` to wide rows with few matches, shuffling only the candidate rows.

    ``listing`` is materialised eagerly, and ``rows`` is read twice.
    """
    listing = scratch_table(listing.select(key))
    candidates_df, unmatched_df = split(rows, listing, [key])
    return union_by_name(
        [
            flag_listed(candidates_df, listing, key, flag),
            unmatched_df.withColumn(flag, F.lit(False)),
        ]
    )

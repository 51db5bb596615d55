"""Skew-tolerant joins and helpers for combining DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping the left side's key columns."""
    return _join_on_keys(left, right, keys, "{left} <=> {right}", how)


def lookup(
    rows: DataFrame, table: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a table with unique keys of the same type. Null keys never match.

    Spark broadcasts the table if it is small enough. Otherwise adaptive query execution splits a
    hot key across tasks, but only when both sides come directly from a shuffle. A table that was
    just grouped by the key does not, because its partitioning is reused. Adding the key's hash to
    the join condition forces both sides to reshuffle, so skew join handling always applies.
    """
    return _join_on_keys(
        rows, table, keys, "hash({left}) = hash({right}) AND {left} = {right}", how
    )


def _join_on_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    condition_template: str,
    how: str,
) -> DataFrame:
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        condition_template.format(left=f"`{key}`", right=f"`{alias}`")
        for key, alias in aliases.items()
    ]
    joined_df = left.join(
        right.withColumnsRenamed(aliases), F.expr(" AND ".join(conditions)), how
    )
    return joined_df.drop(*aliases.values())


def flag_listed(rows: DataFrame, listing: DataFrame, key: str, flag: str) -> DataFrame:
    """Add a boolean ``flag`` for whether the key exists in ``listing``, whose keys are unique."""
    flagged_df = lookup(rows, listing.select(key, F.lit(True).alias(flag)), key)
    return flagged_df.withColumn(flag, F.isnotnull(flag))


def flag_key_exists(
    rows: DataFrame,
    large_df: DataFrame,
    key: str,
    flag: str,
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean ``flag`` for whether the key exists in a much larger table.

    ``large_df`` may contain duplicate keys. It is first semi-joined to the keys of ``rows``, or of
    ``wanted`` if that holds the same keys and is cheaper to read. When there are few such keys,
    ``large_df`` is scanned but never shuffled.
    """
    keys_df = (rows if wanted is None else wanted).select(key).distinct()
    return flag_listed(
        rows, large_df.join(keys_df, key, "left_semi").select(key).distinct(), key, flag
    )


def filter_by_keys(
    rows: DataFrame, wanted: DataFrame, *keys: str, how: str = "semi"
) -> DataFrame:
    """Keep rows whose key is in ``wanted``, or is not with ``how="anti"``. Matching is null-safe.

    Pass a materialised table as ``wanted`` so that Spark knows its size. If it is small, ``rows``
    is not shuffled.
    """
    return join_null_safe(rows, wanted.select(*keys).distinct(), keys, how)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    union_df = union_by_name(summaries)
    return union_df.agg(*[F.max(name).alias(name) for name in union_df.columns])


def diff_by_key(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys of inserted, deleted or updated rows, with both versions of the full row.

    The ``before`` and ``after`` structs are null where the row is absent. Comparison is null-safe.
    """
    row_struct = F.struct(*before.columns)
    return (
        union_by_name(
            [
                before.select(*key, row_struct.alias("before")),
                after.select(*key, row_struct.alias("after")),
            ]
        )
        .groupBy(*key)
        .agg(F.max("before").alias("before"), F.max("after").alias("after"))
        .filter(~F.col("before").eqNullSafe(F.col("after")))
    )

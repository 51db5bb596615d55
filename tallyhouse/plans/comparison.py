"""Prune two versions of a large table to the rows that may differ."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.operators.sieve import split
from tallyhouse.session import scratch_table, run_concurrently
from tallyhouse.sources.files import content_digest


def without_common_rows(
    before: DataFrame, after: DataFrame, suspects: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return both versions, excluding rows that are known to be identical in the two.

    ``suspects`` holds the keys expected to differ. The remaining rows are dropped only if their
    digests match, which costs a scan but no shuffle. Otherwise both versions are returned in full.
    """
    suspects = scratch_table(suspects.select(*key))
    candidate_dfs, remaining_dfs = zip(
        *[split(df, suspects, key) for df in (before, after)]
    )
    before_digest, after_digest = run_concurrently(
        after.sparkSession, *[partial(content_digest, df) for df in remaining_dfs]
    )
    return candidate_dfs if before_digest == after_digest else (before, after)

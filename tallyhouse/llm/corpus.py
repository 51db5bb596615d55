"""Helpers for reading the corpus, generating row keys and filtering rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.sources.files import table_path

# Broadcasting this many 64-bit keys takes about 130 MB.
MAX_BROADCAST_KEYS = 2_000_000


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(input_dir, name))


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def record_key() -> Column:
    """Hash id and text into a non-null key that distinguishes texts with duplicate or null ids."""
    return F.xxhash64("doc_id", "text").alias("record")


def is_held_out(num_buckets: int) -> Column:
    """Deterministically hold out one in ``num_buckets`` ids by CRC32. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_buckets).eqNullSafe(0)


def pack_rows(df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Pack all columns into a ``row`` struct so their names cannot collide with ``extra_cols``."""
    return df.select(F.struct("*").alias("row"), *extra_cols)


def filter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    key: str,
    how: str = "left_semi",
    broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return the rows whose ``key`` is in ``keys_df``, or is not in it for ``left_anti``.

    ``keys_df`` is counted, so it should be materialized. Up to ``broadcast_keys`` keys are
    broadcast to avoid shuffling the texts; larger sets use a shuffle join with the same result.
    """
    keys_df = keys_df.select(key)
    if keys_df.count() <= broadcast_keys:
        return df.join(F.broadcast(keys_df), key, how)
    return lookup(df, keys_df, key, how=how)

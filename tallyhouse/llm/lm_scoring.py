"""Score texts by code length under context-tree weighting, alongside a unigram baseline.

Both models score units independently. A unit is a byte n-gram (a byte with its context) or a word.
One pass counts the units across the corpus, and a second sums their log probabilities per text.
A bounded number of the most frequent units are broadcast and the rest are joined, so the model can
be any size and hot keys never skew the join. N-gram keys are non-negative; words are hashed to
negative keys.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    Columns,
    map_batches,
    map_partitions,
    broadcast_with_code,
)
from tallyhouse.llm.context_tree import MAX_DEPTH, compute_gram_log_probs
from tallyhouse.llm.corpus import is_held_out
from tallyhouse.llm.texts import (
    TextBuffer,
    to_utf8_bytes,
    to_list_array,
    counts_to_offsets,
)
from tallyhouse.session import scratch_table

SMOOTHING = 0.1
MAX_IN_MEMORY_COUNTS = 1_000_000

_WORD_MARK = np.int64(-(2**63))
_END_OF_TEXT = np.int64(-1)


def score_documents(
    docs_df: DataFrame,
    depth: int = 4,
    hold_out_one_in: int = 10,
    broadcast_units: int = 1_000_000,
) -> DataFrame:
    """Train on the texts not held out, using contexts of up to ``depth`` bytes, and score all texts.

    Texts are normalised by lowercasing A-Z, joining words with single spaces and appending an
    end-of-text marker. Returns one row per input row: ``doc_id``, ``held_out``, ``n_tokens`` (words
    plus the marker), ``n_known`` (tokens seen in training), ``train_tokens``, the log10 probabilities
    ``base_score`` (unigram model) and ``score`` (context trees), ``n_bytes`` and ``bits_per_byte``.

    A null or empty text consists of just the marker, and texts are never truncated. Duplicate rows
    are each trained on and scored, and null ids are never held out. With no training texts, each
    byte costs 8 bits. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from 0 to {MAX_DEPTH}")
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"),
        is_held_out(hold_out_one_in).alias("held_out"),
        "text",
    )
    counts_df = scratch_table(_count_units(texts_df, depth))
    train_count = F.col("learned")
    words_df = counts_df.where("key < 0")
    n_train_tokens, vocab_size = words_df.agg(
        F.coalesce(F.sum(train_count), F.lit(0)), F.count_if(train_count > 0)
    ).first()
    word_log_prob = F.log10(
        (train_count + SMOOTHING) / (n_train_tokens + SMOOTHING * (vocab_size + 1))
    )
    grams_df = counts_df.where("key >= 0")
    log_probs_df = scratch_table(
        compute_gram_log_probs(grams_df, depth).unionByName(
            words_df.withColumn("log10", word_log_prob)
        )
    )

    partial_sums_df = scratch_table(
        _sum_common_units(
            texts_df, _collect_most_frequent(log_probs_df, broadcast_units), depth
        )
    )
    is_word = F.col("key") < 0
    rare_sums_df = (
        partial_sums_df.select("row", F.explode("rare").alias("key"))
        .join(log_probs_df, "key")
        .groupBy("row")
        .agg(
            F.count_if(is_word & (train_count > 0)).alias("rare_n_known"),
            F.sum(F.when(is_word, F.col("log10"))).alias("rare_base_score"),
            F.sum(F.when(~is_word, F.col("log10"))).alias("rare_score"),
        )
    )
    totals = [
        (F.col(name) + F.coalesce(f"rare_{name}", F.lit(0))).alias(name)
        for name in ("n_known", "base_score", "score")
    ]
    train_tokens = F.lit(n_train_tokens).cast("long").alias("train_tokens")
    return (
        partial_sums_df.join(rare_sums_df, "row", "left")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            totals[0],
            train_tokens,
            *totals[1:],
            "n_bytes",
        )
        .withColumn(
            "bits_per_byte", -F.col("score") / F.log10(F.lit(2)) / F.col("n_bytes")
        )
    )


def _extract_word_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of all tokens and each text's offset into them."""
    words = TextBuffer([text.lower() for text in texts]).words()
    keys = np.insert(
        words.hashes.view(np.int64) | _WORD_MARK, words.first[1:], _END_OF_TEXT
    )
    return keys, words.first + np.arange(len(words.first))


def _extract_gram_keys(texts: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram key of every byte and each text's offset into them.

    Normalisation removes newlines, so they can serve as start and end markers.
    """
    normalised = [b" ".join(text.lower().split()) for text in texts]
    buffer = TextBuffer([b"\n" * depth + text for text in normalised])
    grams = buffer.eight_bytes()
    grams_per_text = [
        grams[start : start + len(text) + 1]
        for start, text in zip(buffer.starts, normalised)
    ]
    keys = (
        np.concatenate([grams[:0], *grams_per_text]).view(np.int64)
        & 256 ** (depth + 1) - 1
    )
    return keys, counts_to_offsets([len(text) + 1 for text in normalised])


def _count_units(texts_df: DataFrame, depth: int) -> DataFrame:
    """Count each unit's occurrences in all texts (``uses``) and in training texts (``learned``)."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by("key", use_threads=False)
        summed = grouped.aggregate([("learned", "sum"), ("uses", "sum")])
        return summed.rename_columns({"learned_sum": "learned", "uses_sum": "uses"})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        tables: list[pa.Table] = []
        for batch in batches:
            rows = list(
                zip(to_utf8_bytes(batch["text"]), batch["held_out"].to_pylist())
            )
            for is_train in (True, False):
                split_texts = [text for text, held_out in rows if held_out != is_train]
                for units, _ in (
                    _extract_word_keys(split_texts),
                    _extract_gram_keys(split_texts, depth),
                ):
                    keys, counts = np.unique(units, return_counts=True)
                    tables.append(
                        pa.table(
                            {"key": keys, "learned": counts * is_train, "uses": counts}
                        )
                    )
            if sum(map(len, tables)) > 2 * MAX_IN_MEMORY_COUNTS:
                tables = [merge_counts(tables)]
                if len(tables[0]) > MAX_IN_MEMORY_COUNTS:
                    yield tables.pop()
        if tables:
            yield merge_counts(tables)

    def count_in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            chunk.columns
            for table in count_partition(batches)
            for chunk in table.to_batches(2**16)
        )

    return (
        map_partitions(
            texts_df.drop("doc_id"),
            count_in_batches,
            "key long, learned long, uses long",
        )
        .groupBy("key")
        .agg(F.sum("learned").alias("learned"), F.sum("uses").alias("uses"))
    )


def _collect_most_frequent(log_probs_df: DataFrame, limit: int) -> pd.DataFrame:
    """Collect the log probabilities of at most ``limit`` of the most frequent units.

    The cutoff comes from a histogram of a few hundred buckets, which avoids a global sort.
    """
    bucket = F.floor(4 * F.log2("uses"))
    histogram = sorted(log_probs_df.groupBy(bucket).count().collect(), reverse=True)
    cumulative_counts = np.cumsum([count for _, count in histogram])
    top_buckets = [
        bucket_id
        for (bucket_id, _), total in zip(histogram, cumulative_counts)
        if total <= limit
    ]
    common_df = log_probs_df.where(bucket.isin(top_buckets)).selectExpr(
        "key", "log10", "learned > 0 AS known"
    )
    return common_df.toArrow().to_pandas().set_index("key")


def _sum_common_units(
    texts_df: DataFrame, common_units: pd.DataFrame, depth: int
) -> DataFrame:
    """Return each text's partial sums over ``common_units`` and the keys of its remaining units."""
    lookup_bc = broadcast_with_code(texts_df.sparkSession, common_units)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        def sum_per_text(
            keys: np.ndarray, offsets: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray, pa.Array]:
            lookup_idx = lookup_bc.value.index.get_indexer(keys)
            rare_idx = np.flatnonzero(lookup_idx < 0)
            log_probs, known = (
                np.append(lookup_bc.value[name], 0)[lookup_idx]
                for name in ("log10", "known")
            )
            sums = np.add.reduceat(log_probs, offsets[:-1]), np.add.reduceat(
                known, offsets[:-1]
            )
            return *sums, to_list_array(
                keys[rare_idx], np.searchsorted(rare_idx, offsets)
            )

        texts = to_utf8_bytes(batch["text"])
        words = _extract_word_keys(texts)
        grams = _extract_gram_keys(texts, depth)
        base_score, n_known, rare_words = sum_per_text(*words)
        tree_score, _, rare_grams = sum_per_text(*grams)
        counts = np.diff(words[1]), np.diff(grams[1]), n_known
        return (
            *batch.columns[:2],
            *counts,
            base_score,
            tree_score,
            rare_words,
            rare_grams,
        )

    schema = (
        "doc_id long, held_out boolean, n_tokens long, n_bytes long, n_known long, "
        "base_score double, score double, rare_words array<long>, rare_grams array<long>"
    )
    extra_cols = {
        "row": F.monotonically_increasing_id(),
        "rare": F.concat("rare_words", "rare_grams"),
    }
    return (
        map_batches(texts_df, score_batch, schema)
        .withColumns(extra_cols)
        .drop("rare_words", "rare_grams")
    )

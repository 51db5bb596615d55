"""Deduplicate passages by matching spans of consecutive sentences.

A span starts at every sentence. Only span hashes are compared across the corpus, using an
aggregation and a join that adaptive query execution can split, so a passage may occur in any
fraction of the documents. The texts are shuffled once, to join each with the list of its spans
that occur in earlier documents.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import Columns, map_batches
from tallyhouse.llm.corpus import record_key
from tallyhouse.llm.texts import (
    TextBuffer,
    WordSpans,
    to_utf8_bytes,
    expand_runs,
    hash_ranges,
    splitmix64_mix,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.session import scratch_table

MAX_DOC_ID = 2**63 - 1


@dataclass(frozen=True)
class SpanRule:
    """Defines a span as the shortest sentence run meeting the ``sentences`` and ``words`` minimums.

    The word minimum prevents a few short sentences from matching by chance. A sentence ends at a
    line break or at a word ending in ``.``, ``!`` or ``?``. In any window of ``longest_sentence``
    words without a boundary, the bigram with the minimum hash becomes one (winnowing; Schleimer et
    al., 2003). Unpunctuated text therefore has spans too, and a passage is split the same way
    wherever it appears.
    """

    sentences: int = 3
    words: int = 30
    longest_sentence: int = 10

    def __post_init__(self) -> None:
        if min(self.sentences, self.words, self.longest_sentence) < 1:
            raise ValueError("spans and sentences must have at least one word")

    @property
    def always_found(self) -> int:
        """The length in words at which a duplicate passage is guaranteed to contain a full span.

        At most one sentence is left behind at either end of the passage.
        """
        span_words = max(self.words, (self.sentences - 1) * self.longest_sentence + 1)
        return span_words + 2 * self.longest_sentence + 1


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove sentences in duplicate spans, keeping the first span by ``doc_id``, then position.

    Spans match if their words are equal. Returns one row per input row: ``doc_id``, the remaining
    ``text``, ``n_sentences``, ``n_removed_sentences`` and ``n_removed_words``.

    Null and empty texts are unchanged, and long texts are searched in full. Rows with the same id
    are not deduplicated against each other, and null ids sort last. Other columns are ignored, and
    empty input returns no rows.
    """

    def extract_spans(batch: pa.RecordBatch) -> Columns:
        layout = _SentenceLayout(to_utf8_bytes(batch["text"]), rule)
        starts = layout.span_starts[layout.is_new]
        keys = batch.select(["turn", "record"]).take(layout.owner[starts])
        return (
            *keys.columns,
            layout.place[starts],
            layout.hashes[layout.is_new].view(np.int64),
        )

    def remove_duplicates(batch: pa.RecordBatch) -> Columns:
        layout = _SentenceLayout(to_utf8_bytes(batch["text"]), rule)
        seen_positions = batch["seen"]
        text_idx, _ = expand_runs(
            seen_positions.value_lengths().fill_null(0).to_numpy()
        )
        is_removed = layout.covered(
            layout.first[text_idx] + seen_positions.flatten().to_numpy()
        )
        is_null = batch["text"].is_null().to_numpy(zero_copy_only=False)
        texts = pa.array(layout.without(is_removed), pa.binary(), mask=is_null)
        removed_counts = [
            np.bincount(layout.owner, is_removed * weight, batch.num_rows).astype(
                np.int64
            )
            for weight in (1, np.diff(layout.bounds))
        ]
        return batch["doc_id"], texts, np.diff(layout.first), *removed_counts

    texts_df = docs.select(F.col("doc_id").cast("long"), record_key(), "text")
    keyed_df = texts_df.withColumn("turn", F.coalesce("doc_id", F.lit(MAX_DOC_ID)))
    spans_df = map_batches(
        keyed_df, extract_spans, "turn long, record long, place int, span long"
    )
    spans_df = scratch_table(spans_df)
    duplicate_spans_df = (
        spans_df.groupBy("span")
        .agg(F.min("turn").alias("first_turn"), F.count("*").alias("rows"))
        .filter("rows > 1")
    )
    seen_positions_df = (
        lookup(spans_df, duplicate_spans_df, "span", how="inner")
        .filter("turn > first_turn")
        .groupBy("record")
        .agg(F.collect_set("place").alias("seen"))
    )
    counts_schema = "n_sentences long, n_removed_sentences long, n_removed_words long"
    joined_df = lookup(texts_df, seen_positions_df, "record")
    result_df = map_batches(
        joined_df, remove_duplicates, f"doc_id long, text binary, {counts_schema}"
    )
    return result_df.withColumn("text", F.col("text").cast("string"))


class _SentenceLayout:
    """Sentence and span offsets for a batch of texts. Sentence i starts at word ``bounds[i]``."""

    def __init__(self, texts: list[bytes], rule: SpanRule) -> None:
        self.texts = TextBuffer(texts)
        self.words = self.texts.words()
        is_end = _find_sentence_ends(self.texts, self.words, rule.longest_sentence)
        self.bounds = np.append(0, np.flatnonzero(is_end) + 1)
        self.first = np.searchsorted(self.bounds, self.words.first)
        self.owner, self.place = expand_runs(np.diff(self.first))

        min_word_ends = np.searchsorted(self.bounds, self.bounds[:-1] + rule.words)
        self.span_ends = np.maximum(
            min_word_ends, np.arange(len(self.owner)) + rule.sentences
        )
        self.span_starts = starts = np.flatnonzero(
            self.span_ends <= self.first[self.owner + 1]
        )
        word_ranges = self.bounds[starts], self.bounds[self.span_ends[starts]]
        self.hashes = hash_ranges(self.words.hashes, *word_ranges)
        per_text_hashes = self.hashes + splitmix64_mix(
            self.owner[starts].view(np.uint64)
        )
        self.is_new = np.zeros(len(starts), bool)
        self.is_new[np.unique(per_text_hashes, return_index=True)[1]] = True

    def covered(self, duplicate_starts: np.ndarray) -> np.ndarray:
        """Flag sentences in spans that start at ``duplicate_starts`` or repeat within a text."""
        starts = np.append(duplicate_starts, self.span_starts[~self.is_new])
        ends = np.zeros(len(self.owner), np.int64)
        ends[starts] = self.span_ends[starts]
        return np.maximum.accumulate(ends) > np.arange(len(ends))

    def without(self, is_removed: np.ndarray) -> list[bytes]:
        """Return the texts without the flagged sentences and their trailing whitespace."""
        joined = self.texts.joined
        text_ends = self.texts.starts[1:] - 1
        sentence_offsets = np.append(self.words.starts, len(joined))[self.bounds]
        segments: list[list[bytes]] = [[] for _ in text_ends]
        cursors = self.texts.starts[:-1].copy()
        for sentence_idx in np.flatnonzero(is_removed):
            text_idx = self.owner[sentence_idx]
            segments[text_idx].append(
                joined[cursors[text_idx] : sentence_offsets[sentence_idx]]
            )
            cursors[text_idx] = sentence_offsets[sentence_idx + 1]
        return [
            b"".join([*parts, joined[a:b]])
            for parts, a, b in zip(segments, cursors, text_ends)
        ]


def _find_sentence_ends(
    texts: TextBuffer, words: WordSpans, max_words: int
) -> np.ndarray:
    """Flag words that end a sentence. The punctuation may precede a closing quote or bracket."""
    last_byte = texts.data[words.ends - 1]
    prev_byte = texts.data[words.ends - 2]
    is_end = np.isin(
        np.where(np.isin(last_byte, list(b"\"')]")), prev_byte, last_byte), list(b".!?")
    )
    words_before_newline = np.searchsorted(
        words.starts, np.flatnonzero(texts.data == ord("\n"))
    )
    is_end[words_before_newline[words_before_newline > 0] - 1] = True

    bigram_hashes = splitmix64_mix(
        words.hashes + 3 * np.roll(np.where(is_end, 0, words.hashes), 1)
    )
    ranks = np.where(is_end, 0, bigram_hashes)
    window_minima = _sliding_window_reduce(
        np.minimum, np.pad(ranks, max_words - 1), max_words
    )
    return ranks == _sliding_window_reduce(np.maximum, window_minima, max_words)


def _sliding_window_reduce(
    ufunc: np.ufunc, values: np.ndarray, width: int
) -> np.ndarray:
    n_windows = len(values) - width + 1
    return reduce(ufunc, (values[shift : shift + n_windows] for shift in range(width)))

"""Rule-based quality filtering: compute text metrics once, then apply policies to failure bitmasks.

Scanning the texts is the only expensive step. The resulting table (the ledger) holds a few metrics
and one bitmask per document, so applying a new policy or ablating a rule needs no rescan.
Everything is a row-level Spark SQL expression except the ablation, which shuffles only counts.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import pack_rows, text_or_empty
from tallyhouse.llm.expressions import (
    WORD_PATTERN,
    let,
    let_both,
    evaluate_once,
    split_words,
)

REPEAT_WINDOW = 5

# Failure condition per rule. A rule's position is its bit in stored ledgers, so only append new rules.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "n_dup_lines >= 3 AND 100 * n_dup_lines > 30 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 12 * n_words",
    "shouting": "2 * n_capitals > n_letters",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "mostly_bullets": "n_lines >= 3 AND 100 * n_bullet_lines > 90 * n_lines",
    "trailing_ellipses": "100 * n_ellipsis_lines > 30 * n_lines",
    "no_sentence_end": "NOT has_sentence_end",
    "broken_encoding": "1000 * n_broken_chars > word_chars",
}


def rule_bitmask(rules: Iterable[str]) -> int:
    """Return the bitmask for the named rules. Raises ``ValueError`` for an unknown name."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects a document that fails any ``fatal`` rule, or more ``warnings`` than ``tolerated``."""

    version: str
    fatal: tuple[str, ...]
    warnings: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failures: Column) -> Column:
        n_warnings = F.bit_count(failures.bitwiseAND(rule_bitmask(self.warnings)))
        return (failures.bitwiseAND(rule_bitmask(self.fatal)) == 0) & (
            n_warnings <= self.tolerated
        )


BASE_POLICY = QualityPolicy("v1", fatal=("too_few_words", "repeated_windows"))
CURRENT_POLICY = QualityPolicy(
    "v2",
    fatal=(
        *BASE_POLICY.fatal,
        "many_symbols",
        "repeated_lines",
        "shouting",
        "few_letters",
    ),
    warnings=(
        "short_words",
        "long_words",
        "mostly_bullets",
        "trailing_ellipses",
        "no_sentence_end",
        "broken_encoding",
    ),
    tolerated=1,
)
POLICIES = (BASE_POLICY, CURRENT_POLICY)


def evaluate_rules(docs_df: DataFrame) -> DataFrame:
    """Return ``doc_id``, the text metrics and a ``failures`` bitmask (one bit per rule) for each row.

    A null text is treated as empty and fails ``too_few_words``. Texts are never truncated. Rows are
    evaluated independently, so duplicate rows and null ids pass through. Other columns are ignored,
    and empty input returns an empty ledger.
    """
    return _with_failures(docs_df.select("doc_id", "text"), "doc_id")


def apply_policy(
    ledger_df: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add or replace the ``policy`` version column and the ``kept`` flag."""
    policy_cols = {
        "policy": F.lit(policy.version),
        "kept": policy.keeps(F.col("failures")),
    }
    return ledger_df.withColumns(policy_cols)


def filter_passing_documents(
    docs_df: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Return the rows that pass the policy, with all their columns unchanged."""
    ledger_df = _with_failures(pack_rows(docs_df, "text"), "row")
    return apply_policy(ledger_df, policy).filter("kept").select("row.*")


def compute_rule_ablations(
    ledger_df: DataFrame, policies: Iterable[QualityPolicy] = POLICIES
) -> DataFrame:
    """For each policy and rule, count failing documents and the data regained by disabling the rule.

    ``implied`` is the bitmask of other rules failed by every document that fails this rule, which
    reveals redundant rules. ``overlapping`` is the bitmask of other rules failed by any of those
    documents. Both are null if no document fails the rule.
    """
    failures, bit = F.col("failures"), F.col("bit")
    failure_counts_df = ledger_df.groupBy("failures").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rules = [
        F.struct(F.lit(r).alias("rule"), F.lit(rule_bitmask([r])).alias("bit"))
        for r in RULES
    ]
    outcomes = [
        F.struct(
            F.lit(policy.version).alias("policy"),
            (
                policy.keeps(failures.bitwiseAND(F.bitwise_not(bit)))
                & ~policy.keeps(failures)
            ).alias("returns"),
        )
        for policy in policies
    ]
    fails_rule = failures.bitwiseAND(bit) != 0
    return (
        failure_counts_df.select("*", F.inline(F.array(*rules)))
        .select("*", F.inline(F.array(*outcomes)))
        .groupBy("policy", "rule")
        .agg(
            F.sum(fails_rule.cast("long") * F.col("docs")).alias("failing_docs"),
            F.sum(F.col("returns").cast("long") * F.col("docs")).alias("regained_docs"),
            F.sum(F.col("returns").cast("long") * F.col("words")).alias(
                "regained_words"
            ),
            F.bit_and(F.when(fails_rule, failures.bitwiseXOR(bit))).alias("implied"),
            F.bit_or(F.when(fails_rule, failures.bitwiseXOR(bit))).alias("overlapping"),
        )
    )


def _with_failures(df: DataFrame, passthrough_col: str) -> DataFrame:
    bits = [
        F.expr(condition).cast("long") * rule_bitmask([rule])
        for rule, condition in RULES.items()
    ]
    metrics_df = df.select(
        passthrough_col,
        evaluate_once(_compute_text_metrics(text_or_empty()), "measured"),
    )
    return metrics_df.select(passthrough_col, "measured.*").withColumn(
        "failures", sum(bits[1:], bits[0])
    )


def _compute_text_metrics(text: Column) -> Column:
    def build_metrics(words: Column, joined_words: Column, lines: Column) -> Column:
        def count_chars(pattern: str) -> Column:
            return F.regexp_count(joined_words, F.lit(pattern))

        def count_lines(predicate: Callable[[Column], Column]) -> Column:
            return F.size(F.filter(lines, predicate))

        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(joined_words),
            "n_symbols": count_chars("[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_letters": F.length(joined_words) - count_chars(r"[^\p{L}\p{M}]"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_bullet_lines": count_lines(lambda line: line.rlike(r"^[ \t]*+[-*•]")),
            "n_ellipsis_lines": count_lines(
                lambda line: F.rtrim(line).endswith("...") | F.rtrim(line).endswith("…")
            ),
            "n_broken_chars": count_chars(r"\uFFFD"),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()],
            text.rlike("[.!?。！？]").alias("has_sentence_end"),
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        split_words(text),
        lambda words: let_both(
            F.concat_ws("", words), non_blank_lines, partial(build_metrics, words)
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a ``REPEAT_WINDOW``-word window that occurs more than once.

    Windows are compared by 64-bit hash and sorted only for texts that contain a duplicate. Windows
    truncated by the end of the text never match another window.
    """

    def hash_window(word: Column, i: Column) -> Column:
        return F.xxhash64(word, *[F.get(words, i + k) for k in range(1, REPEAT_WINDOW)])

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_hash = F.get(sorted_windows, i - 1)["window"]
            next_hash = F.get(sorted_windows, i + 1)["window"]
            return (entry["window"] == prev_hash) | (entry["window"] == next_hash)

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def non_overlapping_length(start: Column, i: Column) -> Column:
            return F.least(F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW))

        return F.aggregate(
            F.transform(starts, non_overlapping_length),
            F.lit(0),
            lambda acc, x: acc + x,
        )

    def count_repeats(windows: Column) -> Column:
        indexed_windows = F.transform(
            windows, lambda w, i: F.struct(w.alias("window"), i.alias("start"))
        )
        n_repeat_words = let(
            let(F.sort_array(indexed_windows), find_duplicate_starts),
            count_covered_words,
        )
        return F.when(
            F.size(F.array_distinct(windows)) < F.size(windows), n_repeat_words
        ).otherwise(0)

    return let(F.transform(words, hash_window), count_repeats)

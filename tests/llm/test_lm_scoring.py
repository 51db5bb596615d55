import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from tallyhouse.llm.lm_scoring import score_documents
from tests.llm.corpus import (
    documents,
    split_lowercase_words,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.results import assert_same_rows


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 == 0


def iter_bit_contexts(text, depth):
    """Yield (earlier bits of the byte, preceding bytes in reverse, bit) for each bit of the text."""
    data = b"\n" * depth + " ".join(split_lowercase_words(text)).encode() + b"\n"
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        yield from (
            (bits[:k], data[offset - depth : offset][::-1], int(bits[k]))
            for k in range(8)
        )


def build_context_tree_scorer(training_texts, depth):
    """Build a reference context tree weighting (CTW) scorer that returns log10 probabilities.

    A bit's probability is the ratio of the root's weighted probability with and without that bit.
    """
    counts = defaultdict(lambda: [0, 0])
    log_estimate = defaultdict(float)
    children = defaultdict(set)

    def kt_log_prob(node, bit):
        return math.log((counts[node][bit] + 0.5) / (sum(counts[node]) + 1))

    for prefix, context, bit in (
        sample for text in training_texts for sample in iter_bit_contexts(text, depth)
    ):
        for node in ((prefix, context[:length]) for length in range(depth + 1)):
            log_estimate[node] += kt_log_prob(node, bit)
            counts[node][bit] += 1
            children[node].add(context[: len(node[1]) + 1])

    @cache
    def weighted_log_prob(prefix, context, observation=None):
        node = prefix, context
        node_log_prob = log_estimate[node] + (
            kt_log_prob(node, observation[1]) if observation else 0
        )
        if len(context) == depth:
            return node_log_prob
        on_path = {observation[0][: len(context) + 1]} if observation else set()
        children_log_prob = sum(
            weighted_log_prob(prefix, child) for child in children[node] - on_path
        )
        children_log_prob += sum(
            weighted_log_prob(prefix, child, observation) for child in on_path
        )
        return (
            max(node_log_prob, children_log_prob)
            + math.log1p(math.exp(-abs(node_log_prob - children_log_prob)))
            - math.log(2)
        )

    return lambda text: sum(
        weighted_log_prob(prefix, b"", (context, bit)) - weighted_log_prob(prefix, b"")
        for prefix, context, bit in iter_bit_contexts(text, depth)
    ) / math.log(10)


def brute_force_scores(rows, depth):
    training_texts = [row[1] for row in rows if not is_held_out(row[0])]
    token_counts = Counter(
        token
        for text in training_texts
        for token in [*split_lowercase_words(text), None]
    )
    train_tokens = token_counts.total()
    tree_score = build_context_tree_scorer(training_texts, depth)
    for doc_id, text, *_ in rows:
        counts = [token_counts[token] for token in [*split_lowercase_words(text), None]]
        base_score = sum(
            math.log10((c + 0.1) / (train_tokens + 0.1 * (len(token_counts) + 1)))
            for c in counts
        )
        n_known = sum(count > 0 for count in counts)
        yield doc_id, is_held_out(doc_id), len(
            counts
        ), n_known, train_tokens, base_score, tree_score(text)


@pytest.mark.parametrize(
    ("depth", "broadcast_units"), [(4, 1_000_000), (3, 300), (2, 0)]
)
def test_scores_match_brute_force_for_any_broadcast_limit(
    spark, depth, broadcast_units
):
    rows = [
        (doc_id, generate_text(doc_id % 12, 20)) for doc_id in range(40)
    ] + edge_case_rows(long_words=200)
    docs = with_conflicting_columns(documents(spark, rows))
    scores = score_documents(docs, depth, broadcast_units=broadcast_units).collect()
    assert any(row.held_out for row in scores)
    assert_same_rows([row[:7] for row in scores], brute_force_scores(rows, depth))


def test_held_out_prose_has_lower_bits_per_byte_than_noise_and_long_text_is_not_truncated(
    spark,
):
    fluent_id, garbled_id = [doc_id for doc_id in range(100) if is_held_out(doc_id)][:2]
    long_text = generate_text(0, 600_000)
    rows = [
        (None, long_text),
        (fluent_id, generate_text(1, 200)),
        (garbled_id, generate_text(1, 200)[::-1]),
    ]
    scores = {
        row.doc_id: row for row in score_documents(documents(spark, rows)).collect()
    }
    assert (
        scores[fluent_id].bits_per_byte < 2.5 and scores[garbled_id].bits_per_byte > 5
    )
    assert (scores[None].n_tokens, scores[None].n_bytes) == (
        600_001,
        len(long_text.encode()) + 1,
    )


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    row = score_documents(
        documents(spark, [(1, "some text")]), hold_out_one_in=1
    ).first()
    assert (row.train_tokens, row.n_known, row.base_score) == (0, 0, 0)
    assert row.bits_per_byte == pytest.approx(8)

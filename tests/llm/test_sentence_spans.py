from random import Random

import pytest

from tallyhouse.llm.sentence_spans import SpanRule, remove_repeated_spans
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.results import assert_same_rows


def brute_force_span_dedup(texts, rule):
    """Yield each text's sentences after removing duplicate spans. Texts are lists of sentences."""
    seen = set()
    for sentences in texts:
        removed = set()
        for start in range(len(sentences)):
            for end in range(start + rule.sentences, len(sentences) + 1):
                span = tuple(" ".join(sentences[start:end]).split())
                if len(span) >= rule.words:
                    removed.update(range(start, end) if span in seen else ())
                    seen.add(span)
                    break
        yield [
            sentence for index, sentence in enumerate(sentences) if index not in removed
        ]


def collect_deduplicated_texts(spark, rows):
    return {
        r.doc_id: r.text
        for r in remove_repeated_spans(documents(spark, rows)).collect()
    }


def test_span_removal_matches_brute_force(spark):
    rng = Random(0)
    rule = SpanRule(sentences=3, words=12)
    sentence_pool = [generate_text(seed, 1 + seed % 8) for seed in range(12)]
    texts = [rng.choices(sentence_pool, k=rng.randint(0, 25)) for _ in range(120)]
    rows = [
        (doc_id, rng.choice([" ", "\n", "  "]).join(t))
        for doc_id, t in enumerate(texts)
    ]
    actual = sorted(
        remove_repeated_spans(documents(spark, rows).repartition(5), rule).collect()
    )
    expected = list(brute_force_span_dedup(texts, rule))
    assert [split_words(row.text) for row in actual] == [
        " ".join(retained).split() for retained in expected
    ]
    expected_counts = [
        (len(text), len(text) - len(retained))
        for text, retained in zip(texts, expected)
    ]
    assert [
        (row.n_sentences, row.n_removed_sentences) for row in actual
    ] == expected_counts
    assert 0 < sum(n_removed for _, n_removed in expected_counts) < sum(map(len, texts))


def test_keeps_only_first_occurrence_of_duplicate_passage(spark):
    passage = generate_text(0, 56)
    rows = [
        (n, f"{generate_text(n, 20)[:-1]} {passage[:-1]} {generate_text(1000 + n, 20)}")
        for n in range(1, 300)
    ]
    texts = collect_deduplicated_texts(spark, rows)
    inner_sentences = passage.split(". ")[1:-1]
    assert texts.pop(1) == rows[0][1]
    for doc_id, text in texts.items():
        assert text.startswith(generate_text(doc_id, 20)[:-1]) and text.endswith(
            generate_text(1000 + doc_id, 20)
        )
        assert not any(sentence in text for sentence in inner_sentences)


def test_deduplicates_passage_without_punctuation(spark):
    passage = generate_text(0, 150).replace(".", "")
    texts = collect_deduplicated_texts(
        spark, [(1, f"first {passage} one"), (2, f"second {passage} two")]
    )
    assert passage in texts[1] and len(texts[2].split()) < 50


def make_pairs_with_shared_passage(passage_length, sentence_end_prob, num_pairs=400):
    """Yield (doc_id, text) rows in pairs that share one passage surrounded by unique text."""
    rng = Random(passage_length)

    def generate_words(prefix, count):
        return [
            f"{prefix}w{n}" + "." * (rng.random() < sentence_end_prob)
            for n in range(count)
        ]

    for pair_id in range(num_pairs):
        passage = generate_words(f"shared{pair_id}", passage_length)
        for doc_id in (2 * pair_id, 2 * pair_id + 1):
            before, after = (
                generate_words(f"own{doc_id}{side}", rng.randint(0, 30))
                for side in "ab"
            )
            separator = rng.choice(" \n")
            yield doc_id, separator.join(map(" ".join, (before, passage, after)))


@pytest.mark.parametrize("end_chance", [0, 0.04, 0.1, 0.5])
def test_deduplicates_passages_over_fifty_words_and_preserves_surrounding_text(
    spark, end_chance
):
    rule = SpanRule()
    rows = list(make_pairs_with_shared_passage(51, end_chance))
    assert rule.always_found == 51
    texts = collect_deduplicated_texts(spark, rows)
    assert all(texts[doc_id] == text for doc_id, text in rows[::2])
    for doc_id, text in rows[1::2]:
        removed = set(text.split()) - set(texts[doc_id].split())
        assert len(removed) >= rule.words and all(
            word.startswith("shared") for word in removed
        )


def test_keeps_shared_phrase_below_minimum_span_length(spark):
    rows = list(make_pairs_with_shared_passage(SpanRule().words - 1, 0.2))
    assert collect_deduplicated_texts(spark, rows) == dict(rows)


def test_rejects_zero_max_sentence_length():
    with pytest.raises(ValueError, match="at least one word"):
        SpanRule(longest_sentence=0)


def test_edge_case_rows_are_unchanged(spark):
    rows = edge_case_rows(long_words=400_000)
    result_df = remove_repeated_spans(with_conflicting_columns(documents(spark, rows)))
    expected = [(*row[:2], 0) for row in rows]
    assert_same_rows(
        result_df.select("doc_id", "text", "n_removed_words").collect(), expected
    )


def test_null_doc_id_sorts_last(spark):
    text = generate_text(0, 40)
    assert collect_deduplicated_texts(spark, [(None, text), (7, text), (-3, text)]) == {
        None: "",
        7: "",
        -3: text,
    }

from collections import Counter
from random import Random

import pytest

from tallyhouse.llm.quality_rules import (
    BASE_POLICY,
    CURRENT_POLICY,
    RULES,
    QualityPolicy,
    compute_rule_ablations,
    apply_policy,
    rule_bitmask,
    filter_passing_documents,
    evaluate_rules,
)
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.results import assert_same_rows, physical_plan

CLEAN_TEXT = generate_text(1, 80)
SENTENCES = [generate_text(seed, 8) for seed in range(10)]

# Each text is constructed to fail only the rule named by its key.
FAILING_TEXT_BY_RULE = {
    "too_few_words": generate_text(1, 9),
    "repeated_windows": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "many_symbols": CLEAN_TEXT.replace(".", ".#"),
    "repeated_lines": "Menu\n" * 2 + CLEAN_TEXT + "\nMenu" * 2,
    "short_words": " ".join("abcdefghijklmnop") + ".",
    "long_words": " ".join(word * 3 for word in CLEAN_TEXT.split()),
    "shouting": CLEAN_TEXT.upper(),
    "few_letters": " ".join(f"a{number}." for number in range(100, 140)),
    "mostly_bullets": "\n".join(f"- {sentence}" for sentence in SENTENCES),
    "trailing_ellipses": "\n".join(f"{sentence}.." for sentence in SENTENCES),
    "no_sentence_end": CLEAN_TEXT.replace(".", ""),
    "broken_encoding": CLEAN_TEXT + "\N{REPLACEMENT CHARACTER}",
}


def compute_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng = Random(0)
    random_texts = [
        "".join(rng.choices("ab# \n\t", k=rng.randint(0, 300))) for _ in range(60)
    ]
    rows = [
        *enumerate([*random_texts, *FAILING_TEXT_BY_RULE.values(), "a " * 5, "a " * 6]),
        *edge_case_rows(),
    ]
    quality_df = evaluate_rules(with_conflicting_columns(documents(spark, rows)))
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    expected = [(row[0], *compute_quality_metrics(row[1])) for row in rows]
    assert_same_rows(quality_df.select("doc_id", *metric_columns).collect(), expected)


def test_each_rule_sets_its_own_bit(spark):
    quality_df = evaluate_rules(
        documents(spark, enumerate([*map(FAILING_TEXT_BY_RULE.get, RULES), CLEAN_TEXT]))
    )
    failures = [row.failures for row in quality_df.orderBy("doc_id").collect()]
    assert failures == [1 << bit for bit in range(len(RULES))] + [0]


@pytest.mark.parametrize(("words", "fails"), [(39, True), (40, False)])
def test_repeated_word_ratio_up_to_20_percent_is_allowed(spark, words, fails):
    text = f"v w x y z {generate_text(2, words)} v w x y z"
    assert evaluate_rules(documents(spark, [(1, text)])).first().failures == 2 * fails


def test_policies_and_ablations_need_only_stored_bitmask(spark):
    failed_rules = [[], ["shouting"], ["shouting", "too_few_words"], ["long_words"]]
    failed_rules += [["long_words", "no_sentence_end"]]
    quality_df = spark.createDataFrame(
        [(rule_bitmask(rules), 10) for rules in failed_rules],
        "failures long, n_words long",
    )

    def collect_kept_flags(policy):
        return [row.kept for row in apply_policy(quality_df, policy).collect()]

    assert collect_kept_flags(BASE_POLICY) == [True, True, False, True, True]
    assert collect_kept_flags(CURRENT_POLICY) == [True, False, False, True, False]
    assert (
        collect_kept_flags(QualityPolicy("strict", fatal=tuple(RULES)))
        == [True] + [False] * 4
    )

    report = {row[:2]: row[2:] for row in compute_rule_ablations(quality_df).collect()}
    assert report["v2", "shouting"] == (2, 1, 10, 0, rule_bitmask(["too_few_words"]))
    assert report["v2", "long_words"] == (
        2,
        1,
        10,
        0,
        rule_bitmask(["no_sentence_end"]),
    )
    assert report["v2", "too_few_words"] == (
        1,
        0,
        0,
        rule_bitmask(["shouting"]),
        rule_bitmask(["shouting"]),
    )
    assert report["v1", "too_few_words"][:2] == (1, 1)
    assert report["v2", "few_letters"] == (0, 0, 0, None, None)


def test_filter_computes_metrics_once_without_python_udf_or_shuffle(spark):
    filtered_df = filter_passing_documents(
        documents(spark, [(1, CLEAN_TEXT), (2, None), (3, CLEAN_TEXT.upper())])
    )
    plan = physical_plan(filtered_df)
    assert [row.doc_id for row in filtered_df.collect()] == [1]
    assert (
        plan.count("Generate") == 1 and "Exchange" not in plan and "Python" not in plan
    )

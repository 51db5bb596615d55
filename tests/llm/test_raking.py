from collections import Counter
from dataclasses import replace
from random import Random

import pytest

from tallyhouse.llm.raking import MixtureConfig, build_mixture_plan, sample_mixture
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support.results import assert_same_rows, physical_plan

TARGETS = {
    "source": {"web": 2, "books": 1, None: 1},
    "lang": {"en": 3, "de": 2},
    "topic": {"general": 1, "law": 1},
}
MIXTURE = MixtureConfig(TARGETS, token_share=0.2)


@pytest.fixture(scope="module")
def docs(spark):
    rng = Random(0)

    def make_row(doc_id):
        source = rng.choices(["web", "books", None, "spam"], [6, 2, 2, 1])[0]
        lang = "en" if rng.random() < (0.8 if source == "web" else 0.5) else "de"
        text = rng.choice(["Court. ", "so ", "it "]) + "word " * rng.randint(0, 30)
        return doc_id, text, lang, source

    return documents(spark, map(make_row, range(20_000)))


def sum_tokens_by(rows, dimension, weight_column):
    totals = Counter()
    for row in rows:
        totals[row[dimension]] += row.n_tokens * row[weight_column]
    return +totals


def test_marginals_match_targets_exactly_in_expectation_and_approximately_in_sample(
    docs,
):
    plan = build_mixture_plan(docs, MIXTURE).collect()
    token_budget = 0.2 * sum(row.n_tokens for row in plan)
    for dimension, weights in TARGETS.items():
        expected = {
            value: token_budget * w / sum(weights.values())
            for value, w in weights.items()
        }
        assert sum_tokens_by(plan, dimension, "probability") == pytest.approx(
            expected, rel=1e-4
        )
        assert sum_tokens_by(plan, dimension, "kept") == pytest.approx(
            expected, rel=0.1
        )

    probabilities = {
        (r.source, r.lang): r.probability for r in plan if r.topic == "law"
    }
    ratios = [
        probabilities[source, "en"] / probabilities[source, "de"]
        for source in ("web", "books")
    ]
    assert ratios[0] == pytest.approx(ratios[1])


def test_distributed_fit_matches_in_memory_fit(docs):
    in_memory_config = replace(MIXTURE, max_sweeps=2)
    distributed_df = build_mixture_plan(
        docs.repartition(3), replace(in_memory_config, local_cells=0)
    )
    assert_same_rows(
        distributed_df.collect(), build_mixture_plan(docs, in_memory_config).collect()
    )


def test_source_smaller_than_its_target_is_fully_retained(docs):
    plan = build_mixture_plan(
        docs, MixtureConfig({"source": {"spam": 1, "web": 1}}, flattening=1)
    ).collect()
    assert all(row.kept for row in plan if row.source == "spam")
    expected_tokens = sum(row.n_tokens for row in plan) / 4
    assert sum_tokens_by(plan, "source", "probability")["web"] == pytest.approx(
        expected_tokens
    )


def test_edge_case_rows_are_counted_and_can_be_sampled(spark):
    rows = edge_case_rows()
    keep_all_config = MixtureConfig(token_share=1, flattening=1)
    edge_case_df = with_conflicting_columns(documents(spark, rows))
    plan = (
        build_mixture_plan(edge_case_df, keep_all_config)
        .select("doc_id", "n_tokens", "topic")
        .collect()
    )
    assert_same_rows(
        plan, [(row[0], len(split_words(row[1])) + 1, "general") for row in rows]
    )
    assert_same_rows(
        sample_mixture(edge_case_df, keep_all_config).collect(), edge_case_df.collect()
    )
    assert {
        row.topic
        for row in build_mixture_plan(
            edge_case_df, MixtureConfig(topic_column="topic")
        ).collect()
    } == {"mine"}


def test_sampling_profiles_each_text_once_without_shuffle(docs):
    plan = physical_plan(sample_mixture(docs, MIXTURE))
    assert plan.count("profile(") == 1 and "Exchange hashpartitioning" not in plan


@pytest.mark.parametrize(
    "settings",
    [{"token_share": 0}, {"targets": {"year": {}}}, {"targets": {"lang": {"en": -1}}}],
)
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        MixtureConfig(**settings)

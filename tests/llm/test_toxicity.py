"""Tests for the toxicity classifier, using made-up insults inserted into synthetic text."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.recurrent import ForwardPass, init_weights
from tallyhouse.llm.toxicity import fit_toxicity_model, score_toxicity
from tallyhouse.llm.toxicity_model import ModelInputs
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.results import physical_plan

INSULTS = ["grobnitz", "snarkwad", "blightyx"]
LABEL_SCHEMA = "doc_id long, toxic int"


def insert_insults(text, seed, insults=INSULTS):
    rng, words = Random(seed), text.split()
    for _ in range(2):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, generate_text(n, 20 + n % 90)) for n in range(400)]
    rows = [(n, text if n % 5 else insert_insults(text, n)) for n, text in rows]
    labels = [(n, int(n % 5 == 0)) for n in range(400)]
    labels += [(0, 1), (None, 1), (9000, 0), (9001, None), (9102, 0), (777_777, 1)]
    docs = with_conflicting_columns(documents(spark, rows + edge_case_rows()))
    return fit_toxicity_model(
        docs, with_conflicting_columns(spark.createDataFrame(labels, LABEL_SCHEMA))
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        k: rng.normal(0, 0.7, v.shape) for k, v in init_weights(3, 2, rng).items()
    }
    embeddings = rng.normal(size=(5, 3))
    windows = rng.integers(5, size=(4, 6))
    logit_grads = rng.normal(size=4)
    weight_grads, embedding_grads = ForwardPass(
        weights, embeddings, windows, keep_gates=True
    ).backward(logit_grads)

    for param, analytic_grad in [
        (embeddings, embedding_grads),
        *[(weights[k], weight_grads[k]) for k in weights],
    ]:
        for index in np.ndindex(param.shape):
            losses = []
            for step in (1e-6, -2e-6, 1e-6):
                param[index] += step
                losses.append(
                    ForwardPass(weights, embeddings, windows).logits @ logit_grads
                )
            assert analytic_grad[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


@pytest.mark.parametrize("length", [0, 1, 32, 33, 56, 57, 1000])
def test_windows_overlap_and_cover_every_word(length):
    windows = ModelInputs(pa.array([" ".join(f"w{n}" for n in range(length))])).windows
    assert set(windows.ravel()) - {length} == set(range(length))
    assert all(set(a) & set(b) for a, b in zip(windows, windows[1:]))


def test_classifies_unseen_texts(spark, model):
    rows = [(n, generate_text(n, 200)) for n in range(1000, 1200)]
    docs = documents(
        spark, [(n, text if n % 2 else insert_insults(text, n)) for n, text in rows]
    )
    scores_df = score_toxicity(docs, model)
    assert (
        np.mean([(row.score >= 0.5) != row.doc_id % 2 for row in scores_df.collect()])
        >= 0.98
    )
    assert "Exchange" not in physical_plan(scores_df)


def test_character_features_generalize_to_unseen_insult_variants(model):
    texts = [
        insert_insults(generate_text(n, 50), n, ["GROBNITZES", "snarkwads"])
        for n in range(2000, 2020)
    ]
    assert (model.score(pa.array(texts)) >= 0.5).all()


def test_edge_case_rows_are_scored_and_long_text_is_not_truncated(spark, model):
    rows = [*edge_case_rows(), (-1, generate_text(5, 400_000) + " grobnitz snarkwad")]
    scores = score_toxicity(
        with_conflicting_columns(documents(spark, rows)), model
    ).collect()
    assert len(scores) == len(rows) and all(0 <= row.score <= 1 for row in scores)
    assert [row.doc_id for row in scores if row.score >= 0.5] == [-1]


@pytest.mark.parametrize(
    ("labels", "toxic"), [([], False), ([(1, 0)], False), ([(1, 1)], True)]
)
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, labels, toxic):
    docs = documents(spark, [(1, generate_text(1, 50)), (2, None), (3, "grobnitz")])
    model = fit_toxicity_model(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    (score,) = {row.score for row in score_toxicity(docs, model).collect()}
    assert (score >= 0.5) == toxic


@pytest.mark.parametrize("bound", [{"rows_per_class": 3}, {"bytes_per_class": 21}])
def test_training_sample_respects_per_class_limits(spark, monkeypatch, bound):
    monkeypatch.setattr(
        "tallyhouse.llm.toxicity.train", lambda texts, labels, seed: labels
    )
    docs = documents(spark, [(n, f"text {n}") for n in range(10, 90)])
    labels_df = spark.createDataFrame([(n, n % 2) for n in range(10, 90)], LABEL_SCHEMA)
    assert (
        sorted(fit_toxicity_model(docs, labels_df, **bound)) == [False] * 3 + [True] * 3
    )

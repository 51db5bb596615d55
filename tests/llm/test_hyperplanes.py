import numpy as np
import pytest

from tallyhouse.llm.hyperplanes import CosineLshConfig, find_near_duplicate_vectors
from tests.llm.corpus import with_conflicting_columns
from tests.support.results import assert_same_rows

SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def vectors_at_cosine(vectors, cosines, rng):
    """Return a random unit vector with the given cosine similarity to each input vector."""
    base = normalize_vectors(vectors)
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * base).sum(axis=1, keepdims=True) * base
    )
    return base * cosines[:, None] + orthogonal * np.sqrt(1 - cosines**2)[:, None]


def brute_force_near_duplicates(vectors):
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    reachable = adjacency
    while (
        (expanded := reachable.astype(np.float32) @ reachable > 0) != reachable
    ).any():
        reachable = expanded
    component_ids = reachable.argmax(axis=1)
    return [
        (i, adjacency[i].sum() - 1, component_ids[i], component_ids[i] == i)
        for i in range(len(vectors))
    ]


def collect_near_duplicates(spark, vectors, config):
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    return sorted(find_near_duplicate_vectors(vectors_df, config).collect())


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(0)
    originals = rng.standard_normal((1500, 64))
    neighbors = vectors_at_cosine(
        originals, np.where(np.arange(1500) < 1000, 0.9001, 0.8999), rng
    )
    link_counts = [
        row.n_links
        for row in collect_near_duplicates(
            spark, np.vstack([originals, neighbors]), CosineLshConfig()
        )[:1500]
    ]
    assert np.mean(link_counts[:1000]) >= 0.99 and set(link_counts[1000:]) == {0}


@pytest.mark.parametrize("block_rows", [25, 768])
def test_dense_clusters_and_exact_duplicates_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(1)
    centroids = np.repeat(rng.standard_normal((2, 32)), 200, axis=0)
    cosines = np.append(rng.uniform(0.99, 1, 200), rng.uniform(0.88, 1, 200))
    clusters = vectors_at_cosine(centroids, cosines, rng)
    vectors = np.vstack(
        [rng.standard_normal((200, 32)), clusters, *[clusters[195:205]] * 9]
    )
    actual = collect_near_duplicates(
        spark, vectors, CosineLshConfig(recall=1 - 1e-9, block_rows=block_rows)
    )
    assert_same_rows(actual, brute_force_near_duplicates(vectors))


def test_invalid_vectors_have_no_matches_and_null_or_duplicate_ids_stay_separate(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    similar_rows = [
        (None, [1.0, 1.0]),
        (20, [1e200, 1e200]),
        (21, [1e-200, 1e-200]),
        (21, [3.0, 3.0]),
    ]
    other_rows = [
        (30, [1.0, 1.0, 0.0]),
        (None, [-1.0, 1.0]),
        (31, [1.0] * 5000),
        (31, [1.0] * 5000),
    ]
    vectors_df = spark.createDataFrame(
        [*enumerate(invalid_vectors), *similar_rows, *other_rows], SCHEMA
    )
    assert_same_rows(
        find_near_duplicate_vectors(with_conflicting_columns(vectors_df)).collect(),
        [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 30, None)]
        + [(vec_id, 3, 20, vec_id == 20) for vec_id, _ in similar_rows]
        + [(31, 1, 31, True)] * 2,
    )

from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm.blocks import assign_block_pairs
from tallyhouse.llm.chosen_path import (
    JaccardSearchConfig,
    drop_near_duplicates,
    find_near_duplicate_components,
)
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.corpus import filter_by_keys
from tallyhouse.llm.shingles import compute_shingle_sets, compute_minhash_signatures
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    split_lowercase_words,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.results import assert_same_rows


def brute_force_near_duplicates(rows, width, percent):
    def build_shingles(text):
        words = split_lowercase_words(text)
        starts = range(max(len(words) - width + 1, bool(words)))
        return {tuple(words[i : i + width]) for i in starts}

    shingle_sets = [build_shingles(row[1]) for row in rows]
    components = [{i} for i in range(len(rows))]
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if a and 100 * overlap >= percent * (len(a) + len(b) - overlap):
            for member in (merged := components[i] | components[j]):
                components[member] = merged
    for row, shingles, component in zip(rows, shingle_sets, components):
        min_doc_id = min(
            (rows[i][0] for i in component if rows[i][0] is not None), default=None
        )
        yield row[0], len(shingles), min_doc_id, min_doc_id == row[0]


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_components_match_brute_force_near_threshold(spark, width, percent):
    pairs = [
        apply_random_edits(generate_text(n, 150), k, k * (1 + n % 7))
        for n in range(60)
        for k in (0, 1)
    ]
    words = generate_text(99, 400).split()
    sliding_windows = [
        " ".join(words[start : start + 100]) for start in range(0, 300, 6)
    ]
    texts = [*pairs, *sliding_windows, "ONE", "two\nwords", "école", "École", ""]
    rows = [
        *enumerate(texts),
        *edge_case_rows(),
        (-1, apply_random_edits(generate_text(9100, 60_000), 0, 300)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result = find_near_duplicate_components(
        docs, JaccardSearchConfig(width, percent / 100)
    )
    assert_same_rows(
        result.collect(), brute_force_near_duplicates(rows, width, percent)
    )


@pytest.mark.parametrize(("shared", "linked"), [(17, True), (16, False)])
def test_similarity_threshold_is_inclusive(spark, shared, linked):
    words = generate_text(0, 22).split()
    docs = documents(spark, [(1, " ".join(words)), (2, " ".join(words[: shared + 2]))])
    assert (
        find_near_duplicate_components(docs, JaccardSearchConfig(3, 0.85))
        .filter("kept")
        .count()
        == 2 - linked
    )


@pytest.mark.parametrize("max_depth", [1, 12])
def test_finds_all_duplicates_with_large_clusters_and_boilerplate(spark, max_depth):
    cluster = [
        apply_random_edits(generate_text(0, 150), seed, 1 + seed % 5)
        for seed in range(200)
    ]
    templated = [
        f"{generate_text(1, 90)} {apply_random_edits(generate_text(n // 2, 50), n, 1)}"
        for n in range(10, 210)
    ]
    rows = list(enumerate([*cluster, *templated, *[generate_text(2, 50)] * 100]))
    config = JaccardSearchConfig(3, 0.85, node_weight=16, max_depth=max_depth)
    result = find_near_duplicate_components(documents(spark, rows), config)
    assert_same_rows(result.collect(), brute_force_near_duplicates(rows, 3, 85))


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    text = generate_text(0, 200)
    other_text = generate_text(1, 200)
    expected_rows = [(3, text), (None, other_text), (8, None), (8, None), (9, "")]
    duplicate_rows = [
        (3, text),
        (None, text),
        (4, apply_random_edits(text, 0, 1)),
        (None, other_text),
    ]
    result = drop_near_duplicates(
        with_conflicting_columns(documents(spark, duplicate_rows + expected_rows))
    )
    assert_same_rows(
        result.collect(),
        with_conflicting_columns(documents(spark, expected_rows)).collect(),
    )


def test_minhash_signatures_estimate_jaccard_similarity():
    texts = [
        apply_random_edits(generate_text(n, 300), k, 8 * k).encode()
        for n in range(300)
        for k in (0, 1)
    ]
    shingles = compute_shingle_sets(texts, 3)
    pairs = zip(shingles[::2], shingles[1::2])
    jaccard = [len(np.intersect1d(a, b)) / len(np.union1d(a, b)) for a, b in pairs]
    errors = (
        compute_minhash_signatures(shingles)[::2]
        == compute_minhash_signatures(shingles)[1::2]
    ).mean(axis=1) - jaccard
    assert abs(errors.mean()) < 0.006 and errors.std() < 0.036


def test_blocking_generates_each_pair_once_unless_both_are_settled(spark):
    members = spark.range(60).selectExpr(
        "0 group", "id vertex", "1 weight", "id > 19 settled"
    )
    candidate_pairs = [
        tuple(sorted((a.vertex, b.vertex)))
        for a, b in combinations(assign_block_pairs(members, 8).collect(), 2)
        if a.meeting == b.meeting and a.side + b.side == 0
    ]
    assert sorted(candidate_pairs) == [
        pair for pair in combinations(range(60), 2) if pair[0] < 20
    ]


def test_long_chain_forms_single_component(spark):
    labels = connected_components(
        spark.range(500).selectExpr("id AS a", "id + 1 AS b")
    ).collect()
    assert len(labels) == 501 and len({row.component for row in labels}) == 1


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_filter_by_keys_returns_same_rows_with_and_without_broadcast(
    spark, broadcast_keys
):
    def get_filtered_ids(join_type):
        filtered_df = filter_by_keys(
            spark.range(5), spark.range(3, 9), "id", join_type, broadcast_keys
        )
        return sorted(row.id for row in filtered_df.collect())

    assert (get_filtered_ids("left_semi"), get_filtered_ids("left_anti")) == (
        [3, 4],
        [0, 1, 2],
    )

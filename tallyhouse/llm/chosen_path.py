"""Near-duplicate detection with the chosen-path similarity join (Christiani et al., 2018).

Identical shingle sets are deduplicated first. Each distinct set then starts at the root of several
trees. A node uses its own hash to select a few paths of MinHash tokens, and its members are
partitioned by their tokens on each path. Similar sets tend to land in the same child, and the
number of trees is chosen to meet the target recall.

* A small node is compared exhaustively, first by signature and then on the full sets.
* A large node is split again.
* A large node of very similar sets would not shrink if split. It is compared within random blocks,
  which connects most members; the remaining members are then compared against every block.

Tasks emit one edge per matched member rather than all pairs, and only candidate texts are shuffled.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import Columns, group_slices, map_batches, map_group_batches
from tallyhouse.llm.blocks import mode_by_key, find_component_roots, assign_block_pairs
from tallyhouse.llm.components import connected_components, with_component_ids
from tallyhouse.llm.corpus import filter_by_keys, pack_rows, record_key
from tallyhouse.llm.shingles import (
    SIGNATURE_TOKENS,
    compute_intersection_sizes,
    compute_shingle_sets,
    compute_minhash_signatures,
)
from tallyhouse.llm.texts import to_utf8_bytes
from tallyhouse.operators.components import map_to_components
from tallyhouse.operators.joins import lookup, union_by_name
from tallyhouse.session import scratch_table

PATH_TOKENS = 4
DENSITY_TOKENS = 48
SHINGLES_PER_WEIGHT = 2000


@dataclass(frozen=True)
class JaccardSearchConfig:
    """Settings for matching shingle sets with a Jaccard similarity of at least ``threshold``.

    A shingle has ``shingle_words`` words. ``recall`` is the probability of finding a pair exactly
    at the threshold; it is higher for more similar pairs. A node is small if its total weight is at
    most ``node_weight``, where each set has weight 1, or more if it is large. Nodes that are still
    large at ``max_depth`` are compared in blocks, so neither setting causes missed matches.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    node_weight: int = 200
    max_depth: int = 12

    def __post_init__(self) -> None:
        if not (
            0.5 <= self.threshold <= 1
            and 0 < self.recall < 1
            and self.shingle_words > 0
        ):
            raise ValueError(
                "need a threshold in [0.5, 1], a recall in (0, 1) and some words"
            )

    @property
    def paths(self) -> int:
        """Paths per node needed for a pair at the threshold to share 1.5 children on average."""
        return math.ceil(1.5 / self.threshold**PATH_TOKENS)

    @property
    def trees(self) -> int:
        """Trees needed for the recall at any depth, modeling shared nodes as a branching process."""
        collision_prob = self.threshold**PATH_TOKENS
        extinction_prob = 0.0
        for _ in range(self.max_depth):
            extinction_prob = (
                1 - collision_prob + collision_prob * extinction_prob
            ) ** self.paths
        return math.ceil(
            math.log(1 - self.recall) / math.log(max(extinction_prob, 1e-9))
        )

    @property
    def least_agreement(self) -> int:
        """Minimum matching signature tokens. This cutoff uses 5% of the false-negative budget."""
        n, p = SIGNATURE_TOKENS, self.threshold
        cdf = np.cumsum(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )
        return int(np.searchsorted(cdf, (1 - self.recall) / 20))

    @property
    def dense_from(self) -> float:
        """Mean similarity above which splitting a node no longer halves its number of pairs."""
        return (0.5 / self.paths) ** (1 / PATH_TOKENS)


def find_near_duplicate_components(
    docs: DataFrame, config: JaccardSearchConfig = JaccardSearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    The component id is the smallest id in the connected component, and that document is kept. Every
    match is verified on the full shingle sets. Texts that are null or have no words match nothing,
    and texts are never truncated. Duplicate rows get identical results. Null ids sort last, so a
    row with a null id is kept only if all ids in its component are null. Other columns are ignored,
    and empty input returns no rows.
    """
    labeled_df = with_component_ids(_assign_components(docs, config), "doc_id")
    return labeled_df.select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame, config: JaccardSearchConfig = JaccardSearchConfig()
) -> DataFrame:
    """Keep only the row with the smallest id in each component, preserving all columns.

    Null ids sort last, and duplicate rows are reduced to one. Rows with no words are never treated
    as duplicates and are all kept.
    """
    labeled_df = _assign_components(docs, config).filter("n_shingles > 0")
    record_counts = scratch_table(
        labeled_df.groupBy("component", "doc_id", "record").count()
    )
    first_record = F.min(F.struct(F.isnull("doc_id"), "doc_id", "record"))[
        "record"
    ].alias("first")
    duplicate_keys = scratch_table(
        lookup(
            record_counts,
            record_counts.groupBy("component").agg(first_record),
            "component",
        )
        .filter("record != first OR count > 1")
        .selectExpr("record", "record = first AS keep_one")
    )
    packed_df = pack_rows(docs, record_key())
    deduped_df = filter_by_keys(packed_df, duplicate_keys, "record", "left_anti")
    keep_one_keys = duplicate_keys.filter("keep_one")
    if not keep_one_keys.isEmpty():
        first_row = F.min_by("row", F.col("row").cast("string")).alias("row")
        deduped_df = deduped_df.unionByName(
            filter_by_keys(packed_df, keep_one_keys, "record")
            .groupBy("record")
            .agg(first_row)
        )
    return deduped_df.select("row.*")


def _assign_components(docs: DataFrame, config: JaccardSearchConfig) -> DataFrame:
    """Return ``doc_id``, ``record``, ``n_shingles`` and ``component`` for each row.

    Each vertex is a distinct shingle set, identified by its smallest record key. ``component`` is
    null for an empty set.
    """
    texts = docs.select(F.col("doc_id").cast("long"), record_key(), "text")
    sketches = scratch_table(_compute_sketches(texts, config.shingle_words))
    size_weight = F.least(
        F.max("n_shingles") / SHINGLES_PER_WEIGHT, F.lit(config.node_weight / 4)
    )
    vertices = scratch_table(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("record").alias("vertex"),
            F.ceil(size_weight).alias("weight"),
            F.first("signature").alias("signature"),
        )
    )

    def find_edges(groups: DataFrame) -> DataFrame:
        return _verify_candidate_edges(
            _split_by_signature_similarity(groups, vertices, config), texts, config
        )

    leaves = _build_path_trees(vertices, config)
    block = F.pmod(
        F.xxhash64("vertex", "node"), F.ceil(F.col("load") / config.node_weight)
    )
    components = connected_components(
        find_edges(_collect_group_vertices(leaves, "node", block))
    )
    if not (
        dense_leaves := leaves.filter(F.col("load") > config.node_weight)
    ).isEmpty():
        components = _link_remaining_vertices(
            dense_leaves, components, find_edges, config
        )

    digest_labels = vertices.select("digest", F.col("vertex").alias("component"))
    labeled_df = lookup(
        sketches, map_to_components(digest_labels, "component", components), "digest"
    )
    return labeled_df.select("doc_id", "record", "n_shingles", "component")


def _compute_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        shingle_sets = compute_shingle_sets(to_utf8_bytes(batch["text"]), shingle_words)
        sizes = list(map(len, shingle_sets))
        digests = list(map(xxhash.xxh3_128_digest, shingle_sets))
        return (
            *batch.columns[:2],
            sizes,
            digests,
            [row.tobytes() for row in compute_minhash_signatures(shingle_sets)],
        )

    schema = (
        "doc_id long, record long, n_shingles long, digest binary, signature binary"
    )
    return map_batches(texts, sketch_batch, schema)


def _build_path_trees(vertices: DataFrame, config: JaccardSearchConfig) -> DataFrame:
    """Return the members of all leaf nodes, with each node's total weight as ``load``."""
    signatures = vertices.select("vertex", "signature")
    frontier = vertices.withColumn(
        "node", F.explode(F.sequence(F.lit(1), F.lit(config.trees)))
    )
    children = [
        F.xxhash64(
            "node", F.lit(path), *[_chosen_token(path, k) for k in range(PATH_TOKENS)]
        )
        for path in range(config.paths)
    ]
    leaves = []
    is_large = F.col("load") > config.node_weight
    for depth in range(1, config.max_depth + 1):
        child_members = frontier.select(
            "vertex", "weight", F.explode(F.array(*children)).alias("node")
        )
        node_loads = child_members.groupBy("node").agg(
            F.sum("weight").alias("load"), F.count("*").alias("n")
        )
        members = scratch_table(
            lookup(child_members, node_loads.filter("n > 1"), "node", how="inner")
        )
        if depth == config.max_depth or members.filter(is_large).isEmpty():
            return union_by_name([*leaves, members])
        large_nodes = members.filter(is_large).join(signatures, "vertex")
        large_nodes = scratch_table(
            lookup(large_nodes, _estimate_mean_similarity(large_nodes), "node")
        )
        is_dense = F.col("similarity") >= config.dense_from
        leaves += [
            members.filter(~is_large),
            large_nodes.filter(is_dense).select(members.columns),
        ]
        if (frontier := large_nodes.filter(~is_dense)).isEmpty():
            break
    return union_by_name(leaves)


def _chosen_token(path: int, step: int) -> Column:
    return _signature_token(
        F.pmod(F.xxhash64("node", F.lit(path), F.lit(step)), F.lit(SIGNATURE_TOKENS))
    )


def _signature_token(index: Column) -> Column:
    return F.substring("signature", (2 * index + 1).cast("int"), 2)


def _estimate_mean_similarity(members: DataFrame) -> DataFrame:
    """Estimate each node's mean pairwise similarity from sums of random signs, with no self-join."""
    sum_of_squares = " + ".join(
        f"pow(sum(1 - 2 * (hash(node, substring(signature, {2 * index + 1}, 2)) & 1)), 2)"
        for index in range(DENSITY_TOKENS)
    )
    similarity = (
        f"(({sum_of_squares}) / {DENSITY_TOKENS} / count(*) - 1) / (count(*) - 1)"
    )
    return members.groupBy("node").agg(F.expr(similarity).alias("similarity"))


def _collect_group_vertices(members: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Collect each group into a sorted ``vertices`` array. Group sizes must be bounded."""
    sorted_vertices = F.sort_array(F.collect_set("vertex")).alias("vertices")
    return members.groupBy(*group_cols).agg(sorted_vertices).select("vertices")


def _explode_unique_groups(groups: DataFrame) -> DataFrame:
    """Return one row per ``group`` member, deduplicating groups found by multiple trees."""
    unique_groups = groups.filter(F.size("vertices") > 1).distinct()
    keyed_groups = unique_groups.withColumn("group", F.xxhash64("vertices"))
    return keyed_groups.select("group", F.explode("vertices").alias("vertex"))


def _split_by_signature_similarity(
    groups: DataFrame, vertices: DataFrame, config: JaccardSearchConfig
) -> DataFrame:
    """Split each group into connected components based on signature similarity."""
    min_matches = config.least_agreement

    def split_groups(batch: pa.RecordBatch) -> Columns:
        vertex_ids = batch["vertex"].to_numpy()
        subgroups = []
        tokens = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint16)
        tokens = tokens.reshape(-1, SIGNATURE_TOKENS)
        for group in group_slices(batch, "group"):
            match_counts = (tokens[group, None] == tokens[None, group]).sum(
                axis=2, dtype=np.uint8
            )
            roots = find_component_roots(match_counts >= min_matches)
            for root in np.flatnonzero(np.bincount(roots) > 1):
                subgroups.append(np.sort(vertex_ids[group][roots == root]))
        return [subgroups]

    member_signatures = _explode_unique_groups(groups).join(
        vertices.select("vertex", "signature"), "vertex"
    )
    return map_group_batches(
        member_signatures, "group", split_groups, "vertices array<long>"
    )


def _verify_candidate_edges(
    groups: DataFrame, texts: DataFrame, config: JaccardSearchConfig
) -> DataFrame:
    """Match each group by exact Jaccard similarity and return member-to-component-root edges."""
    threshold = Fraction(config.threshold).limit_denominator(10**6)
    shingle_words = config.shingle_words

    def verify_batch(batch: pa.RecordBatch) -> Columns:
        vertex_ids = batch["vertex"].to_numpy()
        shingle_sets = compute_shingle_sets(to_utf8_bytes(batch["text"]), shingle_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        root_ids = vertex_ids.copy()
        for group in group_slices(batch, "group"):
            intersection_sizes = compute_intersection_sizes(shingle_sets[group])
            union_sizes = sizes[group, None] + sizes[None, group] - intersection_sizes
            adjacency = (
                intersection_sizes * threshold.denominator
                >= union_sizes * threshold.numerator
            )
            root_ids[group] = vertex_ids[group][find_component_roots(adjacency)]
        return vertex_ids[vertex_ids != root_ids], root_ids[vertex_ids != root_ids]

    members = scratch_table(_explode_unique_groups(groups))
    candidate_texts = filter_by_keys(
        texts.select(F.col("record").alias("vertex"), "text"), members, "vertex"
    )
    member_texts = members.join(candidate_texts.dropDuplicates(["vertex"]), "vertex")
    return map_group_batches(
        member_texts, "group", verify_batch, "a long, b long", order=["vertex"]
    )


def _link_remaining_vertices(
    dense_leaves: DataFrame,
    components: DataFrame,
    find_edges: Callable[[DataFrame], DataFrame],
    config: JaccardSearchConfig,
) -> DataFrame:
    """Compare all pairs in each dense node, except pairs within its largest component.

    Nodes with the same largest component are merged: they are one cluster found by multiple trees.
    """
    members = map_to_components(
        dense_leaves.withColumn("component", F.col("vertex")), "component", components
    )
    members = scratch_table(members)
    clusters = scratch_table(
        lookup(members, mode_by_key(members, "node", "component", "group"), "node")
        .selectExpr("group", "vertex", "weight", "component = group AS settled")
        .distinct()
    )
    if clusters.filter("NOT settled").isEmpty():
        return components
    edges = find_edges(
        _collect_group_vertices(
            assign_block_pairs(clusters, config.node_weight), "meeting"
        )
    )
    return connected_components(edges.union(components))

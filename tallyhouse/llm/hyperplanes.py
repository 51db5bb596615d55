"""Near-duplicate detection for embeddings using random-hyperplane LSH (Charikar, 2002).

Two vectors at angle t fall on the same side of a random hyperplane with probability 1 - t / pi. The
sign bits from several planes form a bucket key, and multiple hash tables make false negatives
unlikely. Exact cosine similarity is computed within each bucket. A pair is counted only in the
first table where it collides, so matches are counted without materializing the pairs.

Identical vectors are deduplicated first. In an oversized bucket, vectors within half the threshold
angle of a pivot are matched without pairwise comparison. The remainder is compared in blocks.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import Columns, group_slices, map_batches, map_group_batches
from tallyhouse.llm.blocks import mode_by_key, find_component_roots, assign_block_pairs
from tallyhouse.llm.components import connected_components, with_component_ids
from tallyhouse.llm.texts import to_list_array, counts_to_offsets, splitmix64_mix
from tallyhouse.operators.components import map_to_components
from tallyhouse.operators.joins import lookup
from tallyhouse.session import scratch_table

MIN_PLANES = 4


@dataclass(frozen=True)
class CosineLshConfig:
    """Settings for matching vectors with a cosine similarity of at least ``threshold``.

    ``recall`` is the probability of finding a pair exactly at the threshold; it is higher for more
    similar pairs. The number of planes grows with the vector count to keep about ``bucket_rows``
    rows per bucket, and the number of tables grows to maintain recall. A task compares at most two
    blocks of ``block_rows`` rows at a time.
    """

    threshold: float = 0.9
    recall: float = 0.999
    bucket_rows: int = 256
    block_rows: int = 768
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must be between 0 and 1")

    def planes(self, n_vectors: int) -> int:
        return max(
            MIN_PLANES, math.ceil(math.log2(max(n_vectors, 1) / self.bucket_rows))
        )

    def tables(self, n_vectors: int) -> int:
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** self.planes(
            n_vectors
        )
        return math.ceil(math.log(1 - self.recall) / math.log1p(-collision_prob))


def find_near_duplicate_vectors(
    embeddings: DataFrame, config: CosineLshConfig = CosineLshConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    ``n_links`` is the number of other rows that match. The component id is the smallest id in the
    connected component, and that vector is kept. An ``embedding`` that is null, empty or all zeros,
    or contains a null or non-finite value, matches nothing. Vectors of different dimensions never
    match. Duplicate rows match like any identical vectors. Null ids sort last. Other columns are
    ignored, and empty input returns no rows.
    """
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    valid_vector = F.when(is_finite & F.exists(vector, lambda x: x != 0), vector)
    vectors_df = embeddings.select(
        F.col("vec_id").cast("long"), valid_vector.alias("vector")
    )
    vector_counts = (
        vectors_df.dropna(subset="vector")
        .groupBy("vector")
        .agg(F.count("*").alias("copies"))
    )
    vertices = scratch_table(
        vector_counts.withColumn("vertex", F.monotonically_increasing_id())
    )
    hashed_df = scratch_table(_with_buckets(vertices, config))

    cliques = scratch_table(_find_cliques(hashed_df, config))
    clique_sizes = cliques.groupBy("clique").agg(F.sum("copies").alias("size"))
    clique_edges = lookup(cliques, clique_sizes, "clique").selectExpr(
        "vertex AS a", "clique AS b", "size - copies AS links"
    )
    edges = scratch_table(
        _compare_block_pairs(hashed_df, cliques, config).union(clique_edges)
    )
    components = connected_components(
        edges.select("a", "b").filter("a != b").distinct()
    )

    link_counts = edges.groupBy(F.col("a").alias("vertex")).agg(
        F.sum("links").alias("links")
    )
    vector_stats = vertices.join(link_counts, "vertex", "left").selectExpr(
        "vector", "copies - 1 + coalesce(links, 0) AS n_links", "vertex AS component"
    )
    labeled_df = lookup(
        vectors_df, map_to_components(vector_stats, "component", components), "vector"
    ).drop("vector")
    result_df = with_component_ids(labeled_df.fillna(0, "n_links"), "vec_id")
    return result_df.select("vec_id", "n_links", "component_id", "kept")


def _with_buckets(vertices: DataFrame, config: CosineLshConfig) -> DataFrame:
    """Add a ``buckets`` array with one bucket key per hash table."""
    n_vectors = vertices.count()
    n_planes = config.planes(n_vectors)
    n_tables = config.tables(n_vectors)
    seed = config.seed

    def hash_batch(batch: pa.RecordBatch) -> Columns:
        dims = batch["vector"].value_lengths().to_numpy()
        buckets = np.empty((batch.num_rows, n_tables), np.uint64)
        for dim in np.unique(dims):
            rng = np.random.default_rng([seed, dim])
            normals = rng.standard_normal((dim, n_tables * n_planes))
            sign_bits = (
                _normalize_rows(batch["vector"].filter(dims == dim)) @ normals >= 0
            )
            codes = sign_bits.reshape(-1, n_tables, n_planes) @ (
                1 << np.arange(n_planes, dtype=np.uint64)
            )
            salts = rng.integers(2**64, size=n_tables, dtype=np.uint64)
            buckets[dims == dim] = splitmix64_mix(codes + salts)
        offsets = counts_to_offsets([n_tables] * batch.num_rows)
        return *batch.columns, to_list_array(buckets.view(np.int64).ravel(), offsets)

    return map_batches(
        vertices, hash_batch, f"{vertices.schema.toDDL()}, buckets array<long>"
    )


def _find_cliques(hashed_df: DataFrame, config: CosineLshConfig) -> DataFrame:
    """Return vertices near an oversized bucket's pivot, each with one such pivot as ``clique``."""
    members = hashed_df.select("vertex", F.explode("buckets").alias("group"))
    pivots = (
        members.groupBy("group")
        .agg(
            F.count("*").alias("n"),
            F.min_by("vertex", F.xxhash64("vertex")).alias("pivot"),
        )
        .filter(F.col("n") > config.block_rows)
    )
    candidates = (
        lookup(members, pivots, "group", how="inner")
        .select("vertex", "pivot")
        .distinct()
    )
    pivot_vectors = hashed_df.selectExpr("vertex AS pivot", "vector AS centre")
    # The margin far exceeds rounding error, so the triangle inequality holds for computed values.
    min_similarity = math.cos(math.acos(config.threshold) / 2) + 1e-9
    return (
        lookup(candidates.join(hashed_df, "vertex"), pivot_vectors, "pivot")
        .filter(
            _cosine_similarity(F.col("vector"), F.col("centre")).between(
                min_similarity, 2
            )
        )
        .groupBy("vertex", "copies")
        .agg(F.min_by("pivot", F.xxhash64("pivot")).alias("clique"))
    )


def _compare_block_pairs(
    hashed_df: DataFrame, cliques: DataFrame, config: CosineLshConfig
) -> DataFrame:
    """Return one edge per block pair for each vertex ``a`` with new matches outside its clique.

    ``links`` is the number of those matches, and ``b`` is their component root in the block pair.
    """
    threshold = config.threshold

    def compare_batch(batch: pa.RecordBatch) -> Columns:
        vertex_ids, copies, clique, side, table = (
            batch[name].to_numpy()
            for name in ("vertex", "copies", "clique", "side", "table")
        )
        buckets = batch["buckets"].flatten().to_numpy().reshape(batch.num_rows, -1)
        root_ids = vertex_ids.copy()
        link_counts = np.zeros(batch.num_rows, np.int64)
        for block_pair in group_slices(batch, "meeting"):
            unit_vectors = _normalize_rows(batch["vector"][block_pair])
            is_match = unit_vectors @ unit_vectors.T >= threshold
            np.fill_diagonal(is_match, False)
            if not len(matched := np.flatnonzero(is_match.any(axis=1))):
                continue
            adjacency = is_match[np.ix_(matched, matched)]
            idx = block_pair.start + matched
            adjacency &= (side[idx, None] == -side[idx]) & (
                clique[idx, None] != clique[idx]
            )
            for prior_buckets in buckets[idx, : table[block_pair.start]].T:
                adjacency &= prior_buckets[:, None] != prior_buckets
            root_ids[idx], link_counts[idx] = (
                vertex_ids[idx][find_component_roots(adjacency)],
                adjacency @ copies[idx],
            )
        return (
            vertex_ids[link_counts > 0],
            root_ids[link_counts > 0],
            link_counts[link_counts > 0],
        )

    clique_labels = cliques.select("vertex", "clique")
    member_cols = "vertex", "clique", F.posexplode("buckets").alias("table", "group")
    members = hashed_df.join(clique_labels, "vertex", "left").select(*member_cols)
    largest_cliques = scratch_table(
        mode_by_key(members.dropna(subset="clique"), "group", "clique", "main")
    )
    flagged_members = lookup(members, largest_cliques, "group").selectExpr(
        "group",
        "table",
        "vertex",
        "coalesce(clique, -1 - vertex) AS clique",
        "coalesce(clique = main, false) AS settled",
        "1 AS weight",
    )
    block_pairs = assign_block_pairs(
        scratch_table(flagged_members), config.block_rows
    ).drop("group", "settled", "weight")
    schema = "a long, b long, links long"
    return map_group_batches(
        block_pairs.join(hashed_df, "vertex"),
        "meeting",
        compare_batch,
        schema,
        ["vertex"],
    )


def _normalize_rows(vectors: pa.Array) -> np.ndarray:
    """Stack same-dimension vectors as unit-norm rows. Pre-scaling avoids overflow and underflow."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _cosine_similarity(a: Column, b: Column) -> Column:
    def dot(x: Column, y: Column) -> Column:
        products = F.zip_with(x, y, lambda p, q: p.cast("double") * q)
        return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)

    squared_norm_product = dot(a, a) * dot(b, b)
    return F.when(
        squared_norm_product.between(1e-200, 1e200),
        dot(a, b) / F.sqrt(squared_norm_product),
    )

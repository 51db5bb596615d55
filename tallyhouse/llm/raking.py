"""Sample a corpus to match target shares of source, language and topic simultaneously.

Iterative proportional fitting, or raking (Deming and Stephan, 1940), scales the token weight of
each (topic, language, source) cell until all three marginals match their targets. This preserves
the associations between the dimensions. A cell's weight is the sampling probability of its
documents, so it is capped at 1. The texts are scanned twice, and only per-cell sums are shuffled.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import limit_arrow_batch_size
from tallyhouse.llm.corpus import pack_rows, record_key
from tallyhouse.llm.topics import text_profile
from tallyhouse.operators.joins import lookup
from tallyhouse.session import scratch_table

# Source is fitted last in each iteration, so its targets take priority if not all can be met.
DIMENSIONS = ("topic", "lang", "source")


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for sampling ``token_share`` of all tokens, distributed according to ``targets``.

    ``targets`` holds relative weights by dimension and value. ``None`` matches null, and omitted
    values get zero weight. For an omitted dimension, weights are token counts raised to the power
    ``flattening``: 1 preserves its shares, 0 makes them uniform. Topics are inferred from keywords
    unless ``topic_column`` is set. Up to ``local_cells`` cells are fitted in NumPy and broadcast;
    larger tables are fitted and joined in Spark, with the same result.
    """

    targets: Mapping[str, Mapping[str | None, float]] = field(default_factory=dict)
    token_share: float = 0.5
    flattening: float = 0.7
    topic_column: str | None = None
    seed: int = 0
    max_sweeps: int = 100
    tolerance: float = 1e-6
    local_cells: int = 200_000

    def __post_init__(self) -> None:
        if not 0 < self.token_share <= 1 or not set(self.targets) <= set(DIMENSIONS):
            raise ValueError(
                f"token_share must be in (0, 1], and targets among {DIMENSIONS}"
            )
        if any(
            weight < 0
            for weights in self.targets.values()
            for weight in weights.values()
        ):
            raise ValueError("target weights must not be negative")


def build_mixture_plan(
    docs: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return each input row's cell, ``n_tokens``, sampling ``probability`` and ``kept`` flag.

    Documents are never upsampled, so a value with too few tokens for its target is kept in full
    and the sample falls short by the difference. The random draw depends only on the seed, id and
    text; duplicate rows are each counted and are kept or dropped together.

    A null source, language or id is treated like any other value. A null or empty text counts as
    one end-of-text token, and long texts are not truncated. Other columns are ignored, and empty
    input returns no rows.
    """
    columns = "source", "lang", "topic", "n_tokens", "probability", "kept"
    return _with_sampling_decision(docs, config).select("row.doc_id", *columns)


def sample_mixture(
    docs: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return the rows that ``build_mixture_plan`` keeps, with all their columns unchanged."""
    return _with_sampling_decision(docs, config).filter("kept").select("row.*")


def _with_sampling_decision(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    profile = text_profile(F.col("text"))
    topic = F.col(config.topic_column) if config.topic_column else profile["topic"]
    dimension_cols = {"topic": topic, "lang": F.col("lang"), "source": F.col("source")}
    packed_df = pack_rows(
        docs,
        record_key(),
        profile["n_tokens"].alias("n_tokens"),
        *[column.cast("string").alias(dim) for dim, column in dimension_cols.items()],
    ).withColumn("cell", F.xxhash64(*map(F.xxhash64, DIMENSIONS)))

    cells_df = scratch_table(
        packed_df.groupBy("cell", *DIMENSIONS).agg(F.sum("n_tokens").alias("tokens"))
    )
    n_cells, n_tokens = cells_df.agg(
        F.count("*"), F.coalesce(F.sum("tokens"), F.lit(0))
    ).first()
    targets_df = _with_targets(cells_df, n_tokens * config.token_share, config)
    if n_cells <= config.local_cells:
        fitted_df = F.broadcast(_rake_in_memory(targets_df, config))
    else:
        fitted_df = _rake_by_joins(targets_df, config)
    uniform = (
        F.shiftrightunsigned(F.xxhash64("record", F.lit(config.seed)), 11) / 2.0**53
    )
    return lookup(packed_df, fitted_df, "cell").withColumn(
        "kept", uniform < F.col("probability")
    )


def _with_targets(
    cells_df: DataFrame, token_budget: float, config: MixtureConfig
) -> DataFrame:
    """Hash each dimension's values and add their target token counts as ``target_<dimension>``."""

    def build_weight_expr(dimension: str) -> Column:
        if dimension not in config.targets:
            return F.sum("tokens") ** config.flattening
        values, weights = zip(*config.targets[dimension].items())
        hashes = F.array(*[F.xxhash64(F.lit(value)) for value in values])
        weight_map = F.map_from_arrays(
            hashes, F.lit([float(weight) for weight in weights])
        )
        return F.coalesce(F.try_element_at(weight_map, F.col(dimension)), F.lit(0.0))

    targets_df = hashed_df = cells_df.withColumns(
        {dim: F.xxhash64(dim) for dim in DIMENSIONS}
    )
    for dim in DIMENSIONS:
        weights_df = hashed_df.groupBy(dim).agg(build_weight_expr(dim).alias("weight"))
        share = F.try_divide("weight", weights_df.agg(F.sum("weight")).scalar())
        target = (token_budget * F.coalesce(share, F.lit(0.0))).alias(f"target_{dim}")
        targets_df = lookup(targets_df, weights_df.select(dim, target), dim)
    return targets_df


def _rake_in_memory(cells_df: DataFrame, config: MixtureConfig) -> DataFrame:
    table = cells_df.toArrow().sort_by("cell")
    tokens = table["tokens"].to_numpy()
    probs = np.full(len(table), float(config.token_share))
    codes_by_dim = {
        d: np.unique(table[d].to_numpy(), return_inverse=True)[1] for d in DIMENSIONS
    }
    for _ in range(config.max_sweeps):
        prev_probs = probs
        for dim, codes in codes_by_dim.items():
            marginal = np.bincount(codes, tokens * probs)[codes]
            factor = table[f"target_{dim}"].to_numpy() / np.where(
                marginal > 0, marginal, np.inf
            )
            probs = np.minimum(probs * factor, 1)
        if np.abs(probs - prev_probs).max(initial=0) <= config.tolerance:
            break
    fitted_table = pa.table({"cell": table["cell"], "probability": probs})
    return cells_df.sparkSession.createDataFrame(fitted_table)


def _rake_by_joins(cells_df: DataFrame, config: MixtureConfig) -> DataFrame:
    prob = F.col("probability")
    cells_df = scratch_table(
        cells_df.withColumn("probability", F.lit(float(config.token_share)))
    )
    for _ in range(config.max_sweeps):
        cells_df = cells_df.withColumn("before", prob)
        for dim in DIMENSIONS:
            marginals_df = cells_df.groupBy(dim).agg(
                F.sum(F.col("tokens") * prob).alias("reached")
            )
            factor = F.coalesce(F.try_divide(f"target_{dim}", "reached"), F.lit(0.0))
            scaled = F.least(prob * factor, F.lit(1.0))
            joined_df = lookup(cells_df, marginals_df, dim)
            cells_df = scratch_table(
                joined_df.withColumn("probability", scaled).drop("reached")
            )
        if cells_df.filter(F.abs(prob - F.col("before")) > config.tolerance).isEmpty():
            break
    return cells_df.select("cell", "probability")

"""Connected components, optimized for similarity graphs that consist mostly of stars.

Upstream tasks connect each group member to the group's smallest member, so most components converge
after one pass over the neighbors. Only the remaining edges go to the general algorithm, which needs
several passes even on simple graphs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators import components as general
from tallyhouse.operators.joins import lookup
from tallyhouse.session import scratch_table

# Number of minimum-neighbor contraction passes. Capped because a long chain would need many.
QUICK_PASSES = 3


def connected_components(
    edges: DataFrame, quick_passes: int = QUICK_PASSES
) -> DataFrame:
    """Map each ``node`` in the (``a``, ``b``) edge list to a representative node, ``component``."""
    return _contract_graph(scratch_table(edges), quick_passes)


def with_component_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Add ``component_id``, the smallest id per ``component``, and flag rows with it as ``kept``.

    A row with a null component is treated as a singleton.
    """
    df = scratch_table(df)
    min_ids = df.groupBy("component").agg(F.min(id_column).alias("component_id"))
    return (
        lookup(df, min_ids, "component")
        .withColumn("component_id", F.coalesce("component_id", id_column))
        .withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id")))
    )


def _contract_graph(edges: DataFrame, quick_passes: int) -> DataFrame:
    if not quick_passes:
        return scratch_table(general.connected_components(edges))
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least("a", "b").alias("to")
    )
    min_neighbors = endpoints.groupBy("node").agg(F.min("to").alias("component"))
    labels = scratch_table(
        general.map_to_components(min_neighbors, "component", min_neighbors)
    )
    contracted_edges = general.map_to_components(
        general.map_to_components(edges, "a", labels), "b", labels
    )
    remaining_edges = scratch_table(contracted_edges.filter("a != b").distinct())
    if remaining_edges.isEmpty():
        return labels
    return scratch_table(
        general.map_to_components(
            labels, "component", _contract_graph(remaining_edges, quick_passes - 1)
        )
    )

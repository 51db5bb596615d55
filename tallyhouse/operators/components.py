"""Connected components by randomised contraction.

See Boegeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each node is
merged into its minimum-hash neighbour, which on average removes a constant fraction of the nodes
for any graph shape. Long chains thus need logarithmically many iterations, each on a smaller graph.
High-degree nodes are only aggregated or joined; their neighbours are never collected in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.session import scratch_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` that has a neighbour to a ``component``, identified by one of its nodes.

    ``edges`` has the columns ``a`` and ``b``. Direction, duplicates and self-loops are ignored.
    """
    contractions = []
    edges = scratch_table(_normalize_edges(edges))
    while not edges.isEmpty():
        parents = _min_hash_neighbours(edges, seed=len(contractions))
        # Pointer jumping (mapping each node to its grandparent) roughly halves the iterations.
        contraction = scratch_table(map_to_components(parents, "component", parents))
        edges = scratch_table(
            _normalize_edges(
                map_to_components(
                    map_to_components(edges, "a", contraction), "b", contraction
                )
            )
        )
        contractions.append(contraction)

    components = contractions.pop() if contractions else edges.toDF("node", "component")
    for contraction in reversed(contractions):
        components = map_to_components(contraction, "component", components)
    return components


def map_to_components(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component. Unmatched nodes are left unchanged."""
    labels_df = components.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    labelled_df = lookup(df, labels_df, column)
    return labelled_df.withColumn(column, F.coalesce("_label", column)).drop("_label")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    ranked_endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    ]
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*ranked_endpoints).alias("first"),
        )
        .groupBy("node")
        .agg(F.min("first")["node"].alias("component"))
    )

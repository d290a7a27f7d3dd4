"""Graph traversal to any depth in a logarithmic number of iterations.

Each iteration is materialized to scratch storage, truncating lineage and surviving executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, least, struct

from dialtally.operators.joins import lookup_join
from dialtally.operators.sizing import scanned_bytes
from dialtally.sources.scratch import materialize

# Edge lists up to this size are cheaper to process in a single task than to shuffle.
SMALL_GRAPH_BYTES = 2**20


def _materialize_edges(edges: DataFrame) -> DataFrame:
    materialized = materialize(edges)
    return (
        materialized.coalesce(1)
        if scanned_bytes(materialized) <= SMALL_GRAPH_BYTES
        else materialized
    )


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Resolve each ``node`` to its terminal ``target``, given one outgoing edge per node.

    A target is terminal if it has no outgoing edge or has a self-loop. Returns ``node``, the final
    ``target``, ``hops`` and ``ended``, which is false for nodes in or leading into a cycle.
    Uses pointer jumping: each iteration follows the target's target, doubling the distance covered.
    """
    is_self_loop = col("node") == col("target")
    paths = _materialize_edges(
        edges.select(
            "node",
            "target",
            (~is_self_loop).cast("bigint").alias("hops"),
            is_self_loop.alias("ended"),
        )
    )
    previous_count = None
    unresolved_count = paths.where("NOT ended").count()
    # The unresolved node nearest a terminal always resolves, so no progress means only cycles.
    while unresolved_count not in (0, previous_count):
        next_hops = paths.select(col("node").alias("target"), struct("*").alias("next"))
        extended_paths = lookup_join(
            paths.where("NOT ended"), next_hops, ["target"]
        ).selectExpr(
            "node",
            "coalesce(next.target, target) AS target",
            "hops + coalesce(next.hops, 0) AS hops",
            "coalesce(next.ended, true) AS ended",
        )
        paths = _materialize_edges(paths.where("ended").unionByName(extended_paths))
        previous_count = unresolved_count
        unresolved_count = paths.where("NOT ended").count()
    return paths


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the minimum node of its component.

    Roots and nodes with only self-loops are omitted. This alternates the large-star and small-star
    steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
    never grows, and no neighbourhood is collected into a single task.
    """
    endpoint_cols = edges.columns
    directed_edges = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    star_edges = _materialize_edges(directed_edges.where("node != root").distinct())
    while True:
        large_star_edges = _materialize_edges(_large_star(star_edges))
        star_edges = _materialize_edges(_small_star(large_star_edges))
        if star_edges.where("moved").isEmpty():
            return star_edges.select("node", "root")


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root")).toDF(join_key, "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    return lookup_join(edges, _min_neighbours(edges, "root"), ["root"]).selectExpr(
        "node", "coalesce(least, root) AS root", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    relinked = lookup_join(edges, _min_neighbours(edges, "node"), ["node"]).selectExpr(
        "if(root = least, node, root) AS node",
        "least AS root",
        "moved OR root != least AS moved",
    )
    return relinked.groupBy("node", "root").agg(bool_or("moved").alias("moved"))

"""Connected components by alternating star contraction.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the component size, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.operators.layout import deterministic_salt, with_group_totals
from isotherm.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of a two-column edge list as ``node, root`` rows.

    The root is the component's minimum node. Roots and isolated nodes have no row of their own.
    """
    current_edges = materialize(_normalize_edges(edges))
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)))
    return current_edges


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.columns
    oriented = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    return oriented.filter(F.col("node") != F.col("root")).distinct()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    # Repartition up front so the aggregation and the join reuse the same shuffle.
    partitioned = edges.repartition("node", deterministic_salt(edges, "root"))
    return with_group_totals(
        partitioned, ["node"], "root", lowest=(F.min, F.col("root"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    reversed_edge = F.struct(F.col("root").alias("node"), F.col("node").alias("root"))
    bidirectional = edges.select(
        F.inline(F.array(F.struct("node", "root"), reversed_edge))
    )
    # Filtering the edges before the join would force a separate shuffle for that side.
    larger_neighbours = F.filter(F.array("root"), lambda root: root > F.col("node"))
    new_edge_cols = F.explode_outer(larger_neighbours).alias("node"), F.least(
        "lowest", "node"
    ).alias("root")
    return (
        _with_min_neighbour(bidirectional)
        .select(*new_edge_cols)
        .filter(F.isnotnull("node"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    members = F.explode(F.array("node", "root")).alias("member")
    return _normalize_edges(_with_min_neighbour(edges).select(members, "lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    return (
        edges.select(F.posexplode(F.array("root", "node")).alias("has_root", "end"))
        .groupBy("end")
        .agg(F.max("has_root").alias("has_root"), F.count("*").alias("n_links"))
        .filter((F.col("has_root") == 1) & (F.col("n_links") > 1))
        .isEmpty()
    )

"""Connected components of a graph given as an edge list.

The algorithm alternates the large-star and small-star steps from Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014). The number of iterations grows
logarithmically with path length, not linearly.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.skew import with_group_totals
from tripflow.workspace import materialize


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from higher ``node`` to lower ``other``, dropping duplicates and self-loops."""
    endpoints = edges.columns
    oriented = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("other")
    )
    return materialize(oriented.filter(F.col("node") != F.col("other")).distinct())


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    aggregations = {"lowest": (F.min, F.least("node", "other"))}
    return with_group_totals(edges, "node", aggregations, spread_by="other")


def _large_star(edges: DataFrame) -> DataFrame:
    neighbours = _with_min_neighbour(edges.union(edges.select("other", "node")))
    return _orient_edges(neighbours.filter("other > node").select("other", "lowest"))


def _small_star(edges: DataFrame) -> DataFrame:
    endpoint = F.explode(F.array("node", "other"))
    return _orient_edges(_with_min_neighbour(edges).select(endpoint, "lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a lower node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "other")).alias("end", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("end") == 0) & (F.col("links") > 1)).isEmpty()


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the lowest node id in its connected component.

    ``edges`` must have two columns of non-null node ids.
    """
    edges = _orient_edges(edges)
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges.withColumnRenamed("other", "root")

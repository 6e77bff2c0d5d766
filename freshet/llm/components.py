"""Distributed connected components, computed without collecting the graph to the driver.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014), until every component is a star centred on its smallest node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.llm.groups import with_group_minimum
from freshet.llm.staging import Staged


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` (its smallest reachable node) for a two-column edge list.

    The smallest node of each component is omitted from the output. The edge count never grows, and
    there is no limit on node degree.
    """
    edges = Staged(_canonicalize_edges(pairs), "edges")
    while edges.count and not _is_star_forest(edges.rows):
        for step in (_large_star, _small_star):
            previous = edges
            edges = Staged(_canonicalize_edges(step(edges.rows)), "edges")
            previous.discard()
    return edges.rows.toDF("node", "component")


def _canonicalize_edges(pairs: DataFrame) -> DataFrame:
    endpoints = F.greatest(*pairs.columns).alias("node"), F.least(*pairs.columns).alias(
        "other"
    )
    return pairs.select(*endpoints).filter(F.col("node") != F.col("other")).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.stack(F.lit(2), "node", "other", "other", "node").alias("node", "other")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = with_group_minimum(_symmetrize_edges(edges), "node", "other", "least")
    larger_neighbours = neighbours.filter(F.col("other") > F.col("node"))
    return larger_neighbours.select("other", F.least("node", "least").alias("least"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    smaller_neighbours = with_group_minimum(edges, "node", "other", "least")
    source_node = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    return smaller_neighbours.select(source_node.alias("moved"), "least")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    is_internal = (F.min("other") < F.col("node")) & (F.count("*") > 1)
    return (
        not _symmetrize_edges(edges)
        .groupBy("node")
        .agg(is_internal.alias("inner"))
        .filter("inner")
        .count()
    )

"""Connected components by alternating large-star and small-star operations; see Kiveris et al. (2014).

The number of iterations is polylogarithmic in component size, the edge count never grows, and a node's
neighbours are only aggregated or joined, never collected into a list.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.scratch import Store


def connected_components(links: DataFrame, store: Store) -> DataFrame:
    """Return ``node, component_id`` for each node linked to another; the id is the smallest reachable node.

    ``links`` is an undirected edge list with two node columns.
    """
    src, dst = links.columns
    edges = links.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    ).filter("high != low")
    steps = cycle((_large_star, _small_star))
    while True:
        neighbour_bounds = store(_compute_neighbour_bounds(edges))
        if not neighbour_bounds.filter("lowest < node AND highest != lowest").count():
            return neighbour_bounds.select(
                "node", F.col("lowest").alias("component_id")
            )
        edges = store(
            next(steps)(edges, neighbour_bounds)
            .toDF("high", "low")
            .filter("high != low")
            .distinct()
        )


def _compute_neighbour_bounds(edges: DataFrame) -> DataFrame:
    """Compute each node's ``lowest`` neighbour (including itself) and ``highest`` neighbour (excluding itself)."""
    symmetric_edges = edges.toDF("node", "other").union(edges.select("low", "high"))
    lowest = F.least(F.min("other"), "node")
    return symmetric_edges.groupBy("node").agg(
        lowest.alias("lowest"), F.max("other").alias("highest")
    )


def _large_star(edges: DataFrame, around: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of its neighbourhood."""
    return edges.join(around, F.col("low") == F.col("node")).select("high", "lowest")


def _small_star(edges: DataFrame, around: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the minimum of its neighbourhood, replacing their edges."""
    relinked_node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return edges.join(around, F.col("high") == F.col("node")).select(
        relinked_node, "lowest"
    )

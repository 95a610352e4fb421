"""Connected components by alternating large-star and small-star steps.

Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never grows,
and the number of iterations is logarithmic rather than linear in the length of the longest path.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.operators.skew import estimated_bytes, skew_join
from smeltery.session import materialize

# Up to this size, a shuffle-free iteration in a single partition is faster than scheduling many tasks.
ONE_TASK_BYTES = 2 << 20

JoinFn = Callable[[DataFrame, DataFrame, str, str], DataFrame]


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Nodes that are their own root are omitted.
    """
    directed_edges = edges.select(
        F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias("root")
    )
    links = materialize(directed_edges.where(F.col("node") != F.col("root")).distinct())
    while True:
        if estimated_bytes(links) <= ONE_TASK_BYTES:
            current_links = links.coalesce(1)
            join_fn = _sort_merge_join
        else:
            current_links = links
            join_fn = partial(skew_join, profile=links)
        if _has_converged(current_links):
            return links
        links = materialize(_small_star(_large_star(current_links, join_fn), join_fn))


def _sort_merge_join(left: DataFrame, right: DataFrame, on: str, how: str) -> DataFrame:
    return left.join(right.hint("merge"), on, how)


def _get_min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(links: DataFrame, join_fn: JoinFn) -> DataFrame:
    """Replace the smaller endpoint of each edge with its own minimum neighbour, if it has a smaller one."""
    min_neighbours = _get_min_neighbours(links).withColumnRenamed("node", "root")
    return join_fn(links, min_neighbours, "root", "left").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(links: DataFrame, join_fn: JoinFn) -> DataFrame:
    """Reconnect each node and its other smaller neighbours to the node's minimum neighbour."""
    joined = join_fn(links, _get_min_neighbours(links), "node", "left")
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(node.alias("node"), F.col("lowest").alias("root")).distinct()


def _has_converged(links: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = links.select(
        F.posexplode(F.array("root", "node")).alias("points_down", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points_down").alias("points_down"), F.count("*").alias("links")
    )
    return degrees.where((F.col("points_down") == 1) & (F.col("links") > 1)).isEmpty()

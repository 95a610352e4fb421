"""Select a canonical record for each connected component of near-duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.llm.corpus import stored
from smeltery.operators.components import find_connected_components
from smeltery.operators.skew import skew_join


def with_earliest_in_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``earliest``, the minimum ``first`` value in each node's connected component, including the node itself.

    ``nodes`` must be materialized with one row per ``node``. ``edges`` has two columns of node IDs.
    """
    roots = find_connected_components(edges)
    members = roots.unionByName(
        roots.select(F.col("root").alias("node"), "root").distinct()
    )
    earliest_by_root = (
        members.join(nodes.select("node", "first"), "node")
        .groupBy("root")
        .agg(F.min("first").alias("earliest"))
    )
    earliest_by_node = stored(
        skew_join(members, earliest_by_root, "root", profile=roots).select(
            "node", "earliest"
        )
    )
    return nodes.join(earliest_by_node, "node", "left").withColumn(
        "earliest", F.coalesce("earliest", "first")
    )

"""Connected components of a bipartite graph of ids linked through shared keys.

Used to group study ids that share a medical record number, directly or through a chain.
Each round sends every id's current label to its keys (minimum per key), back to the ids
(minimum per id), then jumps each label to its own label (pointer jumping), so chains collapse
in a logarithmic number of rounds. Every step is a join plus a min-aggregation with map-side
combining, and the way back deals a key's ids to several tasks, so a key shared by a large share of
ids holds none of them up. Labels are checkpointed each round to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cryoledger.operators.skew import spread_join


def connected_components(nodes: DataFrame, links: DataFrame, node: str, key: str) -> DataFrame:
    """``(node, component)`` where ``component`` is the smallest node id linked to it.

    ``nodes`` holds every node id (column ``node``), ``links`` the ``(node, key)`` pairs. A node
    without links is its own component. Runs until no label changes.
    """
    links = links.select(node, key).where(F.col(node).isNotNull() & F.col(key).isNotNull()).distinct()
    links = links.checkpoint(eager=True)
    labels = nodes.select(node).where(F.col(node).isNotNull()).distinct()
    labels = labels.select(node, F.col(node).alias("component")).checkpoint(eager=True)
    while True:
        by_key = links.join(labels, node).groupBy(key).agg(F.min("component").alias("via_key"))
        by_node = spread_join(links, by_key, key, [node]).groupBy(node).agg(F.min("via_key").alias("via_node"))
        spread = labels.join(by_node, node, "left").select(
            node, F.least("component", F.coalesce("via_node", "component")).alias("component")
        )
        parent = spread.select(F.col(node).alias("_parent"), F.col("component").alias("_grand"))
        jumped = spread.join(parent, spread["component"] == parent["_parent"], "left").select(
            node, F.least("component", F.coalesce("_grand", "component")).alias("component")
        )
        jumped = jumped.checkpoint(eager=True)
        changed = (
            jumped.alias("n")
            .join(labels.alias("o"), node)
            .where(F.col("n.component") != F.col("o.component"))
            .count()
        )
        labels = jumped
        if changed == 0:
            return labels

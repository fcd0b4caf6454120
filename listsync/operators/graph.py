"""Connected components of entities linked through shared values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listsync.session import materialize


def star_edges(memberships: DataFrame, node: str, group: str) -> DataFrame:
    """Undirected edges linking every node of a group to the group's least node.

    A group of ``n`` nodes yields ``n`` edges rather than ``n * n`` pairs, so a
    hot value shared by a large share of the nodes stays linear.
    """
    m = memberships.select(F.col(node).alias("node"), F.col(group).alias("grp")).distinct()
    centers = m.groupBy("grp").agg(F.min("node").alias("center"))
    links = m.join(centers, "grp").where(F.col("node") != F.col("center")).select("node", "center")
    return (links.select(F.col("node").alias("src"), F.col("center").alias("dst"))
                 .unionByName(links.select(F.col("center").alias("src"), F.col("node").alias("dst"))))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the least node of its component (``node``, ``component``).

    Min-label propagation with pointer jumping: each round every node takes
    the least label among itself and its neighbours, then the label of its
    label.  Labels are written out every round (cutting the lineage, and
    surviving executor loss), and the loop stops when no label changes; each
    round's check is one small count on the driver.
    """
    edges = materialize(edges, "component_edges")
    labels = materialize(nodes.select(F.col("node"), F.col("node").alias("label")).distinct(), "components")
    while True:
        spread = (edges.join(labels.withColumnRenamed("node", "src"), "src")
                       .select(F.col("dst").alias("node"), "label"))
        best = (labels.unionByName(spread).groupBy("node").agg(F.min("label").alias("label")))
        jumped = (best.alias("a").join(best.alias("b"), F.col("a.label") == F.col("b.node"), "left")
                      .select(F.col("a.node").alias("node"),
                              F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label")))
        new = materialize(jumped, "components")
        changed = (new.alias("n").join(labels.alias("o"), "node")
                      .where(F.col("n.label") != F.col("o.label")).limit(1).count())
        labels = new
        if changed == 0:
            break
    return labels.withColumnRenamed("label", "component")

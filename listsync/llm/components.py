"""Connected components of documents and vectors linked in pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listsync.operators.graph import connected_components
from listsync.session import materialize


def thinned_links(links: DataFrame) -> DataFrame:
    """Fewer pairs ``a``, ``b`` that connect the same ids: each ``b`` and its partners are linked with the least partner.

    Where many ids share the same partners, as in a large group of copies, about one pair per id is left.
    """
    least = F.min("a").over(Window.partitionBy("b"))
    ends = F.explode(F.array("a", "b")).alias("b")
    return links.select("a", "b", least.alias("least")).select(F.col("least").alias("a"), ends).where("a <> b").distinct()


def linked_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the least id reachable) of every id in the pairs ``a``, ``b``.

    ``links`` must be a written table; ids without links are not in the result.
    """
    both = links.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        links.select(F.col("b").alias("src"), F.col("a").alias("dst")))
    nodes = both.select(F.col("src").alias("node")).distinct()
    if links.isEmpty():
        return nodes.select(F.col("node").alias("id"), F.col("node").alias("component"))
    return materialize(connected_components(nodes, both).select(F.col("node").alias("id"), "component"), "components")

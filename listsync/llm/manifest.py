"""Merkle manifest of a dataset: one digest that stands for every row, and proofs for single rows.

Rows become leaf digests.  In each part of the dataset, runs of FANOUT
consecutive nodes become the digest of their digests until one is left, the
part's subroot; subroots are joined into the root in the same way.  Inner nodes
are stored by content: a record leads from a digest to its children's digests.

A proof is found from the root down.  The digits of a leaf's rank say which
child to follow at each record; the children not followed are what the proof
needs.  Leaves that share their way go down it as one, so a level costs as many
rows as it has nodes on the way, and no record is looked up by all leaves.
Proofs are read from the leaf up, so the segments are reversed at the end.

Rows are numbered over several tasks and every group holds FANOUT rows at most,
however large a part is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listsync.operators.ids import assign_consecutive_ids
from listsync.session import materialize

FANOUT = 8
_PATH = "array<struct<left:string,right:string>>"


def digest(*texts: Column) -> Column:
    """Lower-case hex SHA-256 of the texts joined without a separator."""
    return F.sha2(F.concat(*texts), 256)


def row_digest(*fields: Column) -> Column:
    """Digest of a row: each field as ``-`` if null, else as its length in bytes, a colon and its text."""
    text = [f.cast("string") for f in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text])


@dataclass(frozen=True)
class Manifest:
    """The tree over all rows.

    ``leaves`` has every ``row`` with its ``tree`` (the number of its part) and
    ``rank`` in it, ``records`` the ``children`` of every inner node's
    ``digest`` by ``height``, ``trees`` a row per part with its ``subroot``,
    ``depth`` and the ``path`` from the subroot to the root.  ``root`` is None
    for a dataset without rows.
    """

    leaves: DataFrame
    records: DataFrame
    trees: DataFrame
    root: str | None


def _union(frames: list[DataFrame]) -> DataFrame:
    return frames[0] if len(frames) == 1 else frames[0].unionByName(_union(frames[1:]))


def _grow(nodes: DataFrame, largest: int) -> tuple[DataFrame, DataFrame]:
    """Records and top nodes (tree, depth, digest) over ``nodes``.

    ``nodes`` has tree, rank, digest and, as nodes, how many its tree has; ``largest`` is the greatest such number.
    """
    level, height = nodes, 0
    top = lambda: level.where("nodes = 1").select("tree", F.lit(height).alias("depth"), "digest")
    tops = [top()]
    records = [level.where("false").select(F.lit(0).alias("height"), "digest", F.array("digest").alias("children"))]
    run = F.sort_array(F.collect_list(F.struct("rank", "digest")))["digest"]
    while largest > 1:
        largest, height = -(-largest // FANOUT), height + 1
        level = materialize(
            level.where("nodes > 1")
                 .groupBy("tree", F.floor(F.col("rank") / FANOUT).alias("rank"), F.ceil(F.col("nodes") / FANOUT).alias("nodes"))
                 .agg(run.alias("children"))
                 .withColumn("digest", digest(F.array_join("children", ""))), "manifest_level")
        records.append(level.select(F.lit(height).alias("height"), "digest", "children").dropDuplicates(["digest"]))
        tops.append(top())
    return _union(records), materialize(_union(tops), "manifest_tops")


def _descend(trees: DataFrame, records: DataFrame, requests: DataFrame) -> DataFrame:
    """``requests`` (tree, rank and more) with the ``path`` from the root down to each leaf.

    ``trees`` has tree, depth, digest and the path that leads to its top node.
    """
    depth = trees.agg(F.max("depth")).first()[0] or 0
    ways = [requests]
    for _ in range(1, depth):
        ways.append(materialize(ways[-1].select("tree", F.floor(F.col("rank") / FANOUT).alias("rank")).distinct(),
                                "manifest_ways"))
    start = lambda height: trees.where(F.col("depth") == height).select("tree", F.lit(0).cast("long").alias("above"), "digest", "path")
    reached = start(depth)
    for height in range(depth, 0, -1):
        children = records.where(F.col("height") == height).select("digest", "children")
        digit = (F.col("rank") % FANOUT).cast("int")
        others = F.struct(F.array_join(F.slice("children", F.lit(1), digit), "").alias("left"),
                          F.array_join(F.slice("children", digit + 2, F.lit(FANOUT)), "").alias("right"))
        way = ways[height - 1]
        found = (way.withColumn("above", F.floor(F.col("rank") / FANOUT))
                    .join(reached.join(children, "digest").drop("digest"), ["tree", "above"])
                    .withColumn("path", F.concat("path", F.array(others).cast(_PATH))))
        if height > 1:
            reached = (found.select("tree", F.col("rank").alias("above"), F.get("children", digit).alias("digest"), "path")
                            .unionByName(start(height - 1)))
    lone = requests.join(start(0).select("tree", "path"), "tree")
    return found.select(*lone.columns).unionByName(lone) if depth else lone


def build_manifest(rows: DataFrame, part: str, order: list[str], leaf: str = "leaf") -> Manifest:
    """The manifest of ``rows``, whose digests are in the column ``leaf``.

    Leaves of a ``part`` ascend by ``order``, rows equal in it by digest, so
    repeated rows give one tree however they are stored.  Parts ascend too;
    nulls come first and form a part of their own.
    """
    keys = [part, *order, leaf]
    keyed = rows.select(F.struct("*").alias("row"), *[F.col(c).alias(f"key{i}") for i, c in enumerate(keys)])
    numbered = assign_consecutive_ids(materialize(keyed, "manifest_rows"), [f"key{i}" for i in range(len(keys))], -1, "rank")
    numbered = materialize(numbered.select("row", F.col("key0").alias("of"), "rank"), "manifest_numbers")
    spans = numbered.groupBy(F.col("of").alias("part")).agg(F.min("rank").alias("first"), F.count(F.lit(1)).alias("nodes"))
    parts = materialize(assign_consecutive_ids(spans, ["first"], -1, "tree"), "manifest_parts")
    # One row per part: small, and then broadcast by its measured size.
    leaves = materialize(numbered.join(parts, F.col("of").eqNullSafe(F.col("part")))
                                 .select("row", "tree", (F.col("rank") - F.col("first")).alias("rank"), "nodes"), "manifest_leaves")
    count, largest = parts.agg(F.count(F.lit(1)), F.max("nodes")).first()
    records, tops = _grow(leaves.select("tree", "rank", "nodes", F.col("row")[leaf].alias("digest")), largest or 0)

    subroots = tops.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("rank"), F.lit(count).alias("nodes"), "digest")
    upper, top = _grow(subroots, count)
    root = top.first()
    path = _descend(top.withColumn("path", F.array().cast(_PATH)), upper, subroots.select("tree", "rank"))
    trees = tops.join(path.select(F.col("rank").alias("tree"), "path"), "tree")
    return Manifest(leaves.drop("nodes"), records, materialize(trees, "manifest_trees"), root and root["digest"])


def inclusion_proofs(manifest: Manifest, requests: DataFrame | None = None) -> DataFrame:
    """Every ``row`` of ``requests`` with the ``subroot`` of its part and its ``proof``, from the leaf up.

    A proof has a segment per level with the digests ``left`` and ``right`` of
    the node on the way, each side as one text; a node alone in its run has
    none.  ``requests`` are rows of ``manifest.leaves``, all of them by default.
    """
    found = _descend(manifest.trees, manifest.records, manifest.leaves if requests is None else requests)
    subroots = manifest.trees.select("tree", F.col("digest").alias("subroot"))
    return found.join(subroots, "tree").withColumn("proof", F.reverse("path")).drop("path")


def proof_digest(proof: Column) -> Column:
    """Digest of all digests in a proof, level by level from the leaf up, left to right."""
    return digest(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""))


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf digest and its proof lead to; it is the manifest's if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda node, s: digest(s["left"], node, s["right"]))

"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

Every vector is projected on many random directions.  On each of them a vector
collides with those of its cell whose places lie in a window around its own.
Cells are made by the signs of further projections, whose number grows with the
logarithm of the input; they rule out most pairs, since a window alone lets a
fixed share of all pairs through.  The count of a pair's collisions then tells
which pairs to check.
Pairs with at least COLLISIONS collisions are checked by their cosine; the
number of orders follows from the recall wanted for pairs right at the threshold.

Equal vectors are compared once.  Vectors within half the threshold's angle of
a common one are all linked with each other by the triangle inequality; such a
group is counted as a whole and its pairs are never formed.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, cos, log2, pi, sqrt
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listsync.llm.components import linked_components
from listsync.llm.corpus import read_corpus
from listsync.llm.vectors import cosine_column, matrices, units, usable_vectors
from listsync.session import materialize

COSINE = 0.9
COLLISIONS = 2
RECALL = 0.9995
WINDOW = 2.5      # half a window, in standard deviations of the distance between vectors at the threshold
CELL = 4          # vectors in a cell on average
GROUP_ORDERS, GROUP_SIGNS = 16, 8  # orders and further signs by which tight groups are found


def order_count(cosine: float, signs: int, recall: float = RECALL) -> int:
    """Orders needed for a pair at ``cosine`` to collide COLLISIONS times with probability ``recall``."""
    p = (1 - acos(cosine) / pi) ** signs * (2 * NormalDist().cdf(WINDOW) - 1)
    orders, missed = 1, 1.0
    while missed > 1 - recall:
        orders += 1
        missed = (1 - p) ** orders + orders * p * (1 - p) ** (orders - 1)
    return orders


def project(vectors: DataFrame, orders: int, signs: int, seed: int = 11) -> DataFrame:
    """``id``, ``cells`` and ``places`` (cell and place in each order) and ``tight`` (finer cells of the first orders)."""
    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows, x in matrices(batch.v):
                x = units(x)
                rng = np.random.default_rng(seed)
                at = x @ rng.normal(size=(x.shape[1], orders))
                # A cell's number begins with the length of its vectors, so those of different lengths never meet.
                cells = np.full((len(x), orders), x.shape[1], np.int64)
                tight = None
                for i in range(signs + GROUP_SIGNS):
                    if i == signs:
                        tight = cells[:, :GROUP_ORDERS].copy()
                    if i < signs:
                        cells = 2 * cells + (x @ rng.normal(size=(x.shape[1], orders)) > 0)
                    else:
                        tight = 2 * tight + (x @ rng.normal(size=(x.shape[1], tight.shape[1])) > 0)
                yield pd.DataFrame({"id": batch.id.iloc[rows].to_numpy(), "cells": list(cells), "places": list(at),
                                    "tight": list(tight)})

    return vectors.select("id", "v").mapInPandas(
        places, "id long, cells array<long>, places array<double>, tight array<long>")


def _at_least(pairs: DataFrame, vectors: DataFrame, cosine: float) -> DataFrame:
    side = lambda x: vectors.select(F.col("id").alias(x), F.col("v").alias(f"v{x}"))
    near = pairs.join(side("a"), "a").join(side("b"), "b").withColumn("_cosine", cosine_column(F.col("va"), F.col("vb")))
    return near.where(F.col("_cosine") >= cosine).select("a", "b")


def near_vector_classes(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors``.

    Vectors of equal length with at least the ``cosine`` are linked.  n_links counts the other
    rows linked directly, component_id is the least vec_id reachable over links
    and ``kept`` marks that row.  Vectors that cannot be compared (see
    ``usable_vectors``) have no links.
    """
    rows = materialize(usable_vectors(vectors), "vectors")
    distinct = materialize(rows.groupBy("v").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")),
                           "distinct_vectors")
    n = distinct.count()
    signs = max(0, round(log2(max(1, n) / CELL)))
    projected = materialize(project(distinct, order_count(cosine, signs), signs), "projections")

    # Tight groups: everyone within half the angle of the least member found.
    half = cos(acos(cosine) / 2) + 1e-9
    tight = projected.select("id", F.posexplode("tight").alias("order", "cell"))
    first = tight.groupBy("order", "cell").agg(F.min("id").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    close = _at_least(tight.join(first, ["order", "cell"]).where("id != a").select("a", F.col("id").alias("b")).distinct(),
                      distinct, half)
    groups = materialize(distinct.select("id", "copies").join(
        close.groupBy(F.col("b").alias("id")).agg(F.min("a").alias("a")), "id", "left")
        .select("id", "copies", F.least("id", F.coalesce("a", "id")).alias("group")), "vector_groups")

    # Collisions across groups: one of the two lies outside the largest group of the cell.
    placed = projected.join(groups, "id").select("id", "group", F.posexplode(F.arrays_zip("cells", "places"))
                                                 .alias("order", "at"))
    placed = placed.select("id", "group", "order", F.col("at.cells").alias("cell"), F.col("at.places").alias("place"))
    largest = (placed.groupBy("order", "cell", "group").agg(F.count(F.lit(1)).alias("n"))
                     .groupBy("order", "cell").agg(F.max(F.struct("n", "group")).alias("top"), F.sum("n").alias("n"))
                     .where("n > top.n").select("order", "cell", F.col("top.group").alias("main")))
    mixed = materialize(placed.join(largest, ["order", "cell"]), "vector_cells")
    others = mixed.where("group != main").select("order", "cell", F.col("id").alias("b"), F.col("group").alias("gb"),
                                                 F.col("place").alias("pb"))
    window = WINDOW * sqrt(2 - 2 * cosine)
    collisions = (mixed.join(others, ["order", "cell"])
                       .where((F.abs(F.col("place") - F.col("pb")) <= window) & (F.col("group") != F.col("gb"))
                              & ((F.col("group") == F.col("main")) | (F.col("id") < F.col("b"))))
                       .groupBy(F.least("id", "b").alias("a"), F.greatest("id", "b").alias("b"))
                       .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= COLLISIONS))
    links = materialize(_at_least(collisions.select("a", "b"), distinct, cosine), "vector_links")

    members = groups.groupBy("group").agg(F.sum("copies").alias("members"))
    weighed = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).join(
        groups.select(F.col("id").alias("b"), "copies"), "b")
    across = weighed.groupBy(F.col("a").alias("id")).agg(F.sum("copies").alias("across"))
    found = linked_components(materialize(
        links.unionByName(groups.where("id != group").select(F.col("group").alias("a"), F.col("id").alias("b"))),
        "vector_links"))
    classes = (distinct.join(groups.drop("copies"), "id").join(members, "group").join(across, "id", "left")
                       .join(found, "id", "left")
                       .select("v", (F.col("members") - 1 + F.coalesce("across", F.lit(0))).alias("n_links"),
                               F.coalesce("component", "id").alias("component")))
    compared = rows.join(classes, "v").select(F.col("id").alias("vec_id"), "n_links", "component")
    return (vectors.select("vec_id").join(compared.dropDuplicates(["vec_id"]), "vec_id", "left")
                   .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                           F.coalesce("component", "vec_id").alias("component_id"))
                   .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def near_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of all embeddings."""
    return near_vector_classes(read_corpus(spark, tables_dir, "embeddings"))

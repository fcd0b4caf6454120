"""Nearest vectors by an inverted multi-index.

The index quantises the two halves of each vector separately; a cell is a pair
of centroids, so few centroids make many cells.  A query visits cells by the
sum of its distances to their centroids, drawn from a heap, and its neighbours
are chosen among the vectors of the visited cells by their true cosine.  How
far queries must go is measured when the index is built: for a sample of
queries the true neighbours are searched among all vectors, and the share of
the vectors to visit is set so that the wanted share of them is found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from listsync.llm.corpus import read_corpus
from listsync.llm.vectors import matrix, units, usable_vectors
from listsync.session import materialize

FIT_ROWS = 20_000   # vectors that centroids are fitted on at most
TRIAL_QUERIES = 200  # vectors whose true neighbours set how far queries go
RECALL = 0.97       # share of the true neighbours of the trial queries that must be found
CELL = 200          # vectors in a cell on average, until there are CENTROIDS for each half
CENTROIDS = 512
BLOCK = 4_000       # vectors of a cell, and queries, compared in one task at a time
NEIGHBOURS = "query_id long, vec_id long, score double"


def fit_centroids(x: np.ndarray, k: int, rounds: int = 12, seed: int = 3) -> np.ndarray:
    """Centroids of k-means; fewer than ``k`` if there are fewer distinct rows."""
    rng = np.random.default_rng(seed)
    distinct = np.unique(x, axis=0)
    c = distinct[rng.permutation(len(distinct))[:k]]
    for _ in range(rounds):
        near = distances(x, c).argmin(axis=1)
        sums = np.zeros_like(c)
        np.add.at(sums, near, x)
        n = np.bincount(near, minlength=len(c))[:, None]
        c = np.where(n > 0, sums / np.maximum(n, 1), c)
    return c


def distances(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Squared distance of every row of ``x`` to every centroid."""
    return (x ** 2).sum(axis=1)[:, None] - 2 * x @ c.T + (c ** 2).sum(axis=1)[None, :]


@dataclass
class MultiIndex:
    """Centroids of both halves, the vectors in each cell and the share of all vectors that a query visits."""

    first: np.ndarray
    second: np.ndarray
    sizes: np.ndarray | None = None
    share: float = 1.0

    def halves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        u, d = units(x), self.first.shape[1]
        return distances(u[:, :d], self.first), distances(u[:, d:], self.second)

    def cells(self, x: np.ndarray) -> np.ndarray:
        a, b = self.halves(x)
        return a.argmin(axis=1) * len(self.second) + b.argmin(axis=1)

    def visit(self, a: np.ndarray, b: np.ndarray) -> Iterator[int]:
        """Cells by ascending sum of the distances ``a`` and ``b`` to their two centroids."""
        i, j = np.argsort(a, kind="stable"), np.argsort(b, kind="stable")
        heap = [(a[i[0]] + b[j[0]], 0, 0)]
        while heap:
            _, x, y = heappop(heap)
            yield int(i[x]) * len(b) + int(j[y])
            if y + 1 < len(j):
                heappush(heap, (a[i[x]] + b[j[y + 1]], x, y + 1))
            if y == 0 and x + 1 < len(i):
                heappush(heap, (a[i[x + 1]] + b[j[0]], x + 1, 0))

    def visited(self, x: np.ndarray) -> list[list[int]]:
        """For each row the cells that it visits: those that hold vectors, until ``share`` of all is reached."""
        out, enough = [], self.share * self.sizes.sum()
        for a, b in zip(*self.halves(x)):
            cells, seen = [], 0
            for cell in self.visit(a, b):
                if self.sizes[cell]:
                    cells.append(cell)
                    seen += self.sizes[cell]
                    if seen >= enough:
                        break
            out.append(cells)
        return out

    def depth(self, query: np.ndarray, cell: int) -> float:
        """Share of all vectors in the cells that the query visits up to ``cell``."""
        a, b = self.halves(query[None, :])
        seen = 0
        for c in self.visit(a[0], b[0]):
            seen += self.sizes[c]
            if c == cell:
                break
        return seen / self.sizes.sum()


def nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, x: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` nearest rows of ``x`` for each query but the query itself, ties to smaller ids."""
    order = np.argsort(ids, kind="stable")
    ids, x = ids[order], x[order]
    norms, out = np.sqrt((x * x).sum(axis=1)), []
    for start in range(0, len(queries), 500):
        rough = units(queries[start:start + 500]) @ (x / norms[:, None]).T
        rough[query_ids[start:start + 500, None] == ids[None, :]] = -np.inf
        last = np.partition(rough, max(0, len(ids) - k), axis=1)[:, max(0, len(ids) - k)]
        for i, q in enumerate(queries[start:start + 500]):
            at = np.flatnonzero(rough[i] >= max(last[i], -2) - 1e-9)
            score = (x[at] * q).sum(axis=1) / (norms[at] * np.sqrt((q * q).sum()))
            best = np.argsort(-score, kind="stable")[:k]
            out.append(pd.DataFrame({"query_id": query_ids[start + i], "vec_id": ids[at[best]], "score": score[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def build_index(rows: DataFrame, k: int, recall: float = RECALL) -> tuple[MultiIndex, DataFrame]:
    """The index of ``rows`` (id, v) for ``k`` neighbours, and the rows with their ``cell``, written.

    The centroids are fitted on FIT_ROWS rows chosen by hash; every row is indexed.
    """
    n = rows.count()
    fit = rows.orderBy(F.xxhash64("id"), "id").limit(FIT_ROWS).toPandas()
    x = units(matrix(fit.v))
    half, count = -(-x.shape[1] // 2), int(np.clip(round((n / CELL) ** 0.5), 1, CENTROIDS))
    index = MultiIndex(fit_centroids(x[:, :half], count), fit_centroids(x[:, half:], count))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(cell=index.cells(matrix(batch.v)))

    placed = materialize(rows.mapInPandas(place, "id long, v array<double>, cell long"), "multi_index")
    sizes = placed.groupBy("cell").count().toPandas()
    index.sizes = np.zeros(len(index.first) * len(index.second), np.int64)
    index.sizes[sizes.cell] = sizes["count"]

    trial = fit[:TRIAL_QUERIES]
    trial_ids, trial_x = trial.id.to_numpy(), matrix(trial.v)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found = nearest(trial_ids, trial_x, batch.id.to_numpy(), matrix(batch.v), k)
                yield found.merge(batch[["id", "cell"]].drop_duplicates("id"), left_on="vec_id", right_on="id").drop(
                    columns="id")

    true = _top(placed.mapInPandas(search, f"{NEIGHBOURS}, cell long"), k).toPandas()
    vectors = dict(zip(trial_ids, trial_x))
    depths = sorted(index.depth(vectors[q], c) for q, c in zip(true.query_id, true.cell))
    index.share = depths[min(len(depths) - 1, int(recall * len(depths)))] if depths else 1.0
    return index, placed


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, recall: float = RECALL) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` nearest vectors found for each query.

    ``is_query`` picks the queries among the rows by ``vec_id``; a query is not
    its own neighbour.  ``score`` is the cosine in double precision; ties go to
    the smaller vec_id, and rows that repeat a vec_id count once.  Vectors that
    cannot be compared (see ``usable_vectors``) take no part on either side.
    Neighbours are as long as the query: each length has an index of its own,
    but for rare lengths, whose few vectors are all compared.
    """
    spark = vectors.sparkSession
    rows = materialize(usable_vectors(vectors).dropDuplicates(["id"]), "vectors")
    if rows.isEmpty():
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    queries = rows.withColumn("vec_id", F.col("id")).where(is_query).select("id", "v")
    length = F.size("v")
    counts = {r["n"]: r["count"] for r in rows.groupBy(length.alias("n")).count().collect()}
    common = [n for n in counts if counts[n] > BLOCK] or [max(counts, key=lambda n: (counts[n], n))]
    found = [search_index(rows.where(length == n), queries.where(length == n), k, recall) for n in common]
    if len(common) < len(counts):
        asked, held = (side.where(~length.isin(common)).groupBy(length) for side in (queries, rows))
        found.append(asked.cogroup(held).applyInPandas(lambda a, b: compare(a, b, k), NEIGHBOURS))
    return _top(reduce(DataFrame.unionByName, found).where(F.col("score") >= -2), k).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def compare(asking: pd.DataFrame, held: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest of the rows held for each row asking."""
    if not len(asking) or not len(held):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    return nearest(asking.id.to_numpy(), matrix(asking.v), held.id.to_numpy(), matrix(held.v), k)


def search_index(rows: DataFrame, queries: DataFrame, k: int, recall: float) -> DataFrame:
    """Candidates for the ``k`` nearest of each query among ``rows``, all of one length, found by their index."""
    index, placed = build_index(rows, k, recall)
    parts = -(-queries.count() // BLOCK) or 1
    blocks = -(-index.sizes // BLOCK)

    def go(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 100):
                some = batch[start:start + 100]
                visits = [[(c, b) for c in cells for b in range(blocks[c])] for cells in index.visited(matrix(some.v))]
                out = some.assign(at=visits).explode("at")
                yield pd.DataFrame({"id": out.id, "v": out.v, "cell": [a[0] for a in out["at"]],
                                    "block": [a[1] for a in out["at"]]})

    # A cell's vectors are dealt to blocks and the queries to parts, so no task holds more than BLOCK or so of each.
    block_count = F.ceil(F.count(F.lit(1)) / BLOCK)
    cells = placed.groupBy("cell").agg(block_count.alias("blocks"))
    stored = (placed.join(cells, "cell")
                    .select("id", "v", "cell", F.pmod(F.xxhash64("id"), F.col("blocks")).alias("block"),
                            F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")))
    asked = (queries.mapInPandas(go, "id long, v array<double>, cell long, block long")
                    .withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")))

    keys = ["cell", "block", "part"]
    return asked.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInPandas(lambda a, b: compare(a, b, k), NEIGHBOURS)


def nearest_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_vectors(read_corpus(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)

"""Near-duplicate documents by SetSketch registers.

A document is the set of its word 5-grams (shingles).  Its sketch has one
register per seed: the least of exponentially distributed hashes of the
shingles, kept only as its truncated logarithm.  Such registers merge by taking
the greater one, fit in a byte whatever the size of the set, and agree more
often the more alike two sets are.

Documents with equal shingle sets are one class from the start.  Classes whose
registers agree in a whole band are candidates.  A candidate pair's registers
give a likelihood for each degree of similarity; pairs whose most likely one
lies clearly below the threshold are left, all others are checked on their full
sets.  To find groups without comparing all their members, each bucket's
members are first compared with one of them; what this links is one component,
and only pairs across components are compared after that.

A large group of loose copies leaves many components in the same buckets, so
shingles that few documents have decide there.  Two documents that share such a
shingle are found through it.  Two that share none have at most their common
shingles in common, which bounds the size of a partner; documents with many
rare shingles then have hardly any.  Both rules are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listsync.llm.components import linked_components, thinned_links
from listsync.llm.corpus import read_corpus
from listsync.session import materialize

WORDS = 5
SIMILARITY = 0.75
BANDS, ROWS = 42, 6  # a pair of similarity 0.75 shares no band in 3 of 10,000 cases, one of 0.8 in 2 of a million
REGISTERS = BANDS * ROWS
BASE, RATE, TOP = 1.1, 20.0, 255  # registers are floor(1 - log_BASE(hash)), hashes exponential with RATE, within 0..TOP
COMMON = 50  # shingles of more documents than this are common; the value affects speed only
SIZE_STEP = 1.1  # ratio between classes of set sizes
CHARACTERS = 250_000  # of the texts sketched at a time
MARGIN = 0.15  # five standard errors of the similarity estimated from the registers

_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PLACES = np.array([pow(0x9E3779B97F4A7C15, i + 1, 1 << 64) for i in range(WORDS + 1)], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles, of the whole text.

    Words are separated by ASCII white space, with A-Z in lower case.  A text of
    fewer than five words is one shingle; one without words has none.
    """
    words = [(t or "").encode().lower().split() for t in texts]
    ends = np.cumsum([0, *map(len, words)])
    if not ends[-1]:
        return [np.zeros(0, np.uint64) for _ in texts]
    flat = np.empty(ends[-1], object)
    flat[:] = [w for ws in words for w in ws]
    codes, distinct = pd.factorize(flat)
    hashes = pd.util.hash_array(distinct, categorize=False)[codes]
    out = []
    for start, end in zip(ends, ends[1:]):
        h, n = hashes[start:end], int(end - start)
        width = min(n, WORDS)
        x = np.full(max(0, n - width + 1) if n else 0, width, np.uint64)
        for i in range(width):
            x = x + h[i:n - width + 1 + i] * _PLACES[i]
        out.append(np.unique(mix(x)))
    return out


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """SetSketch registers, a row of REGISTERS bytes per set; zeros for an empty set.

    Each shingle stands for a stream of points whose gaps are exponential and
    whose registers are random, so the first point in each register is an
    exponential hash of its own.  A stream is followed only while it can still
    lower a register: about one point per shingle for large sets.
    """
    least = np.full((len(sets), REGISTERS), np.inf)
    flat = least.reshape(-1)
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    state = np.concatenate([*sets, np.zeros(0, np.uint64)]).astype(np.uint64)
    at, points, done = np.zeros(len(state)), 1, 0
    while len(state):
        steps = np.arange(done + 1, done + points + 1, dtype=np.uint64) * _STEP
        h = mix(state[:, None] + steps[None, :])
        gaps = -np.log(((h >> np.uint64(12)).astype(np.float64) + 0.5) / (1 << 52)) / (RATE * REGISTERS)
        gaps[:, 0] += at
        times = np.cumsum(gaps, axis=1)
        registers = (mix(h ^ _STEP) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(flat, (rows[:, None] * REGISTERS + registers).ravel(), times.ravel())
        at = times[:, -1]
        alive = at < least.max(axis=1)[rows]
        rows, state, at = rows[alive], state[alive], at[alive]
        done += points
        points = min(2 * points, 64)
    with np.errstate(divide="ignore"):
        return np.clip(np.floor(1 - np.log(least) / np.log(BASE)), 0, TOP).astype(np.uint8)


def likely_similarity(a: np.ndarray, b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of pairs of sets, from the registers and the set sizes together.

    For similarity j and shares u, v of the sizes, a register of the first set
    is greater with probability p(u - v j) and that of the second with
    p(v - u j), where p(x) = -log_b(1 - x (b - 1) / b).
    """
    more, less = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    same = a.shape[1] - more - less
    u = (sizes_a / (sizes_a + sizes_b))[:, None]
    grid = np.linspace(0, 1, 101)[None, :] * np.minimum(u / (1 - u), (1 - u) / u)
    p = lambda x: -np.log1p(-np.maximum(x, 1e-12) * (BASE - 1) / BASE) / np.log(BASE)
    up, down = p(u - (1 - u) * grid), p((1 - u) - u * grid)
    fit = more * np.log(up) + less * np.log(down) + same * np.log(np.maximum(1 - up - down, 1e-12))
    return np.take_along_axis(grid, fit.argmax(axis=1)[:, None], axis=1)[:, 0]


def _parts(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """``batch`` in parts of about CHARACTERS at most, so long texts don't take more memory than short ones."""
    part = batch.text.str.len().fillna(0).cumsum() // CHARACTERS
    yield from (rows for _, rows in batch.groupby(part.to_numpy()))


def document_sketches(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, content (a 128-bit digest of the set) and registers."""
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in _parts(batch):
                sets = shingle_sets(list(part.text))
                digest = [np.array([s.sum(), mix(s ^ _STEP).sum()], np.uint64).tobytes() for s in sets]
                yield pd.DataFrame({"doc_id": part.doc_id, "n_shingles": [len(s) for s in sets], "content": digest,
                                    "registers": [r.tobytes() for r in sketches(sets)]})

    return docs.select("doc_id", "text").mapInPandas(
        sketch, "doc_id long, n_shingles long, content binary, registers binary")


def document_sets(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id and shingles, its full set of hashes."""
    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in _parts(batch):
                yield pd.DataFrame({"id": part.doc_id,
                                    "shingles": [s.view(np.int64) for s in shingle_sets(list(part.text))]})

    return docs.select("doc_id", "text").mapInPandas(sets, "id long, shingles array<long>")


def _likely(pairs: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a``, ``b`` whose registers don't rule out the similarity."""
    @F.pandas_udf("boolean")
    def may_link(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
        registers = lambda x: np.frombuffer(b"".join(x), np.uint8).reshape(len(x), REGISTERS)
        out = []
        for i in range(0, len(a), 1000):
            s = slice(i, i + 1000)
            out.append(likely_similarity(registers(a[s]), registers(b[s]), size_a[s].to_numpy(float),
                                         size_b[s].to_numpy(float)) >= similarity - MARGIN)
        return pd.Series(np.concatenate([*out, np.zeros(0, bool)]))

    side = lambda x: classes.select(F.col("id").alias(x), F.col("registers").alias(f"r{x}"), F.col("n").alias(f"n{x}"))
    sized = (pairs.join(side("a"), "a").join(side("b"), "b")
                  .where(F.least("na", "nb") >= F.lit(similarity) * F.greatest("na", "nb")))
    return sized.where(may_link("ra", "rb", "na", "nb")).select("a", "b")


def _sets_of(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """The written shingle sets of the documents in ``ids``; only their texts are read again."""
    wanted = ids.select(F.col("id").alias("doc_id")).distinct()
    return materialize(document_sets(docs.join(wanted, "doc_id", "left_semi")).dropDuplicates(["id"]), "shingles")


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs whose full shingle sets reach the similarity."""
    side = lambda x: sets.select(F.col("id").alias(x), F.col("shingles").alias(f"s{x}"))
    both = F.size(F.array_intersect("sa", "sb"))
    percent = round(100 * similarity)
    return materialize(pairs.join(side("a"), "a").join(side("b"), "b")
                            .where(100 * both >= percent * (F.size("sa") + F.size("sb") - both)).select("a", "b"),
                       "near_duplicate_links")


def _reach(apart: Column, similarity: float) -> Column:
    """Size of the largest set that can be similar to one of ``n`` shingles, ``apart`` of which it lacks."""
    percent = round(100 * similarity)
    return F.floor((100 + percent) * (F.col("n") - apart) / percent) - F.col("n")


def with_first(members: DataFrame) -> DataFrame:
    """``members`` (bucket, id and n, the bucket's size) with ``first``, the document that its bucket is compared with.

    That is the one that meets most others in all its buckets, which in a group
    of loose copies is close to what they are copies of.  One chosen by its id
    may be a copy that few others are similar to.
    """
    met = members.groupBy("id").agg(F.sum("n").alias("met"))
    first = (members.join(met, "id").groupBy("bucket")
                    .agg(F.min(F.struct((-F.col("met")).alias("order"), "id")).alias("least"))
                    .select("bucket", F.col("least.id").alias("first")))
    return members.join(first, "bucket").select("bucket", "id", "first")


def mixed_buckets(placed: DataFrame) -> DataFrame:
    """The members (bucket, id, component) of buckets with several components, and ``main``, the component of most of them.

    A pair across components has a member outside any one of them; outside the
    largest are the fewest, whichever document the bucket begins with.
    """
    sizes = placed.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    several = (sizes.groupBy("bucket").agg(F.count(F.lit(1)).alias("components"),
                                           F.max(F.struct("n", "component")).alias("largest"))
                    .where("components > 1").select("bucket", F.col("largest.component").alias("main")))
    return placed.join(several, "bucket").select("bucket", "id", "component", "main")


def _pairs_across(mixed: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a``, ``b`` of different components that may be similar.

    ``mixed`` has the members (bucket, id, component, main) of buckets with several
    components, ``sets`` their shingles.  A shingle has one row per document at most.
    """
    counted = (sets.select("id", F.explode("shingles").alias("shingle"))
                   .withColumn("documents", F.count(F.lit(1)).over(Window.partitionBy("shingle"))))
    rare = (counted.where(F.col("documents") <= COMMON)
                   .groupBy("id").agg(F.sort_array(F.collect_list(F.struct("documents", "shingle"))).alias("rare")))
    sized = (sets.select("id", F.size("shingles").alias("n")).join(rare, "id", "left")
                 .withColumn("rare", F.coalesce("rare", F.array().cast("array<struct<documents:bigint,shingle:bigint>>"))))
    own = F.size(F.filter("rare", lambda x: x["documents"] == 1))
    least = F.greatest(F.lit(1), F.floor(similarity * F.col("n")))
    # Similar sets share one of their rarest shingles: each lacks n - least of the other's at most.
    telling = F.filter(F.slice("rare", 1, F.col("n") - least.cast("int") + 1), lambda x: x["documents"] > 1)
    documents = materialize(
        sized.join(mixed.select("id", "component").distinct(), "id")
             .select("id", "component", "n", least.alias("least"), _reach(own, similarity).alias("reach"),
                     _reach(F.size("rare"), similarity).alias("common_reach"), telling["shingle"].alias("telling")),
        "near_duplicate_sizes")

    def met(one: DataFrame, other: DataFrame, on: list[str]) -> DataFrame:
        side = lambda rows, x: rows.select(*on, F.col("id").alias(x), F.col("component").alias(f"c{x}"),
                                           F.col("n").alias(f"n{x}"), F.col("reach").alias(f"r{x}"))
        return (side(one, "a").join(side(other, "b"), on).where("ca != cb and nb <= ra and na <= rb")
                              .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))

    by_shingle = documents.select("id", "component", "n", "reach", F.explode("telling").alias("shingle"))

    # Without a rare shingle in common: by bucket and by the sizes a partner can have.
    size_class = lambda n: F.floor(F.log(n) / F.log(F.lit(SIZE_STEP)))
    placed = mixed.join(documents.select("id", "n", "least", F.col("common_reach").alias("reach")), "id").where(
        "reach >= least")
    sizes = F.sequence(size_class(F.col("least")), size_class(F.col("reach")))
    return (met(by_shingle, by_shingle, ["shingle"])
            .unionByName(met(placed.where("component != main").withColumn("size", F.explode(sizes)),
                             placed.withColumn("size", size_class(F.col("n"))), ["bucket", "size"])).distinct())


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs``.

    Documents whose shingle sets have at least the Jaccard ``similarity`` (in
    whole percent) are linked; component_id is the least doc_id reachable over
    links, and ``kept`` marks that document.  Null and empty texts have no
    shingles and are linked with nothing.  Rows with a null doc_id take no part
    and are kept; rows that repeat a doc_id should repeat its text too.
    """
    sketched = materialize(document_sketches(docs), "sketches")
    filled = sketched.where("n_shingles > 0 and doc_id is not null")
    classes = materialize(filled.groupBy("content").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("registers").alias("registers")),
        "sketch_classes")

    band = lambda b: F.xxhash64(F.lit(b), F.substring("registers", b * ROWS + 1, ROWS))
    banded = classes.select("id", F.explode(F.array(*[band(b) for b in range(BANDS)])).alias("bucket"))
    sizes = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = materialize(with_first(materialize(banded.join(sizes, "bucket"), "sketch_buckets")), "sketch_buckets")

    stars = shared.where("id != first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    stars = materialize(_likely(stars, classes, similarity), "near_duplicate_candidates")
    links = _verified(stars, _sets_of(stars.select(F.explode(F.array("a", "b")).alias("id")), docs), similarity)
    found = linked_components(materialize(thinned_links(links), "near_duplicate_links"))

    # Each bucket's first document has been compared with all others there.
    placed = (shared.where("id != first").join(found, "id", "left")
                    .select("bucket", "id", F.coalesce("component", "id").alias("component")))
    mixed = materialize(mixed_buckets(placed), "mixed_buckets")
    sets = _sets_of(mixed, docs)
    across = materialize(_likely(_pairs_across(mixed, sets, similarity), classes, similarity),
                         "near_duplicate_candidates")
    ids = across.select(F.explode(F.array("a", "b")).alias("id"))
    more = _verified(across, sets.join(ids, "id", "left_semi"), similarity)

    # These pairs link whole components, so only the components are joined, not their documents again.
    of = lambda x: found.select(F.col("id").alias(x), F.col("component").alias(f"c{x}"))
    met = (more.join(of("a"), "a", "left").join(of("b"), "b", "left")
               .select(F.coalesce("ca", "a").alias("x"), F.coalesce("cb", "b").alias("y")).where("x <> y")
               .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    joined = linked_components(materialize(met, "near_duplicate_components"))
    labels = (classes.join(found, "id", "left").select("content", F.coalesce("component", "id").alias("found"))
                     .join(joined.select(F.col("id").alias("found"), "component"), "found", "left")
                     .select("content", F.coalesce("component", "found").alias("component")))
    return (sketched.join(labels, "content", "left")
                    .withColumn("component_id", F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(),
                                                       F.col("component")).otherwise(F.col("doc_id")))
                    .select("doc_id", "n_shingles", "component_id",
                            F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def near_duplicate_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicate_classes(read_corpus(spark, tables_dir, "documents"))

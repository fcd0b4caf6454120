"""Toxicity scores of whole texts by a factorization machine over hashed terms.

A text becomes the set of its hashed terms: its words, and the first letters of
longer words, which stand for all their endings.  A factorization machine adds
a weight for each term and, through a few factors per term, a weight for each
pair of terms.  So it learns combinations, such as an insult that only counts
beside the mention of a group, that a sum of single weights misses.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listsync.llm.corpus import read_corpus
from listsync.session import materialize

HASHES = 1 << 26      # range of the term hashes
STEM = 4              # letters of a longer word that make its second term
TRAINING_ROWS = 20_000  # labelled rows that a model is fitted on at most
TERMS = 512           # terms most telling by themselves that a model keeps
PAIR_TERMS = 2048     # most frequent terms, among which it also looks for telling pairs
PAIRS = 128           # most telling pairs whose terms it keeps too
FACTORS = 8
LOOKED_UP = 256       # texts whose terms are looked up at a time; the value affects memory and speed only


def hashed_terms(text: Column) -> Column:
    """The distinct terms of a text as an array of hashes; empty for null and empty texts."""
    words = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"))
    known = F.filter(words, lambda w: w != "")
    term = lambda kind, w: F.pmod(F.xxhash64(F.lit(kind), w), F.lit(HASHES)).cast("int")
    long_words = F.filter(known, lambda w: F.char_length(w) > STEM)
    return F.array_distinct(F.concat(F.transform(known, lambda w: term(0, w)),
                                     F.transform(long_words, lambda w: term(1, F.substring(w, 1, STEM)))))


@dataclass
class FactorizationMachine:
    """``terms`` ascending; score of a set x: bias + sum w_i + sum over pairs of <v_i, v_j>, as a probability."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        rows, columns = find_terms(texts, self.terms)
        v = self.factors[columns]
        sums = np.stack([np.bincount(rows, v[:, f], len(texts)) for f in range(v.shape[1])], axis=1)
        squares = np.bincount(rows, (v ** 2).sum(axis=1), len(texts))
        z = self.bias + np.bincount(rows, self.weights[columns], len(texts)) + ((sums ** 2).sum(axis=1) - squares) / 2
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def find_terms(texts: list[np.ndarray], terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text number, place in ``terms``) of each term of the texts that ``terms`` has."""
    hashes = np.concatenate([*texts, np.zeros(0, np.int32)]).astype(np.int64)
    rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    if not len(terms):
        return rows[:0], rows[:0]
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    found = terms[at] == hashes
    return rows[found], at[found]


def first_terms(counted: DataFrame, order: list[Column], most: int) -> list[int]:
    """The first ``most`` terms of ``counted`` in the given order.

    They are gathered into one row on the executors.  Fetched as rows, the
    driver would get the first ``most`` of every partition and choose itself.
    """
    return counted.orderBy(*order).limit(most).agg(F.collect_list("term")).collect()[0][0]


def telling_terms(rows: DataFrame, most: int = TERMS) -> list[int]:
    """Terms of at least three texts whose presence depends most on the label (chi-squared).

    ``rows`` has the array ``terms`` and the 0/1 label ``toxic``.
    """
    n, toxic = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).collect()[0]
    if not 0 < toxic < n:
        return []
    share = toxic / n
    gap = F.pow(F.col("seen") - F.col("n") * share, 2) / F.col("n") * (1 + F.col("n") / F.greatest(F.lit(1), n - F.col("n")))
    counted = (rows.select("toxic", F.explode("terms").alias("term")).groupBy("term")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("seen")).where("n >= 3"))
    return first_terms(counted, [gap.desc(), F.col("term")], most)


def frequent_terms(rows: DataFrame, most: int = PAIR_TERMS) -> list[int]:
    """The terms that most texts have, but for those that nearly all have."""
    n = rows.count()
    counted = (rows.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
                   .where((F.col("n") >= 10) & (F.col("n") <= 0.98 * n)))
    return first_terms(counted, [F.col("n").desc(), F.col("term")], most)


def text_bits(texts: list[np.ndarray], terms: np.ndarray) -> np.ndarray:
    """A row of bits per term that marks the texts with it, in words of 64.

    Only some texts are looked up at a time, as the places of all their terms
    would take many times the memory of the bits.
    """
    bits = np.zeros((len(terms), -(-len(texts) // 64) * 8), np.uint8)
    for start in range(0, len(texts), LOOKED_UP):
        rows, columns = find_terms(texts[start:start + LOOKED_UP], terms)
        rows = rows + start
        np.bitwise_or.at(bits, (columns, rows // 8), (1 << rows % 8).astype(np.uint8))
    return bits.view(np.uint64)


def telling_pairs(texts: list[np.ndarray], toxic: np.ndarray, terms: list[int], most: int = PAIRS) -> list[tuple[int, int]]:
    """Pairs of ``terms`` that together say something about the label that they don't say one by one.

    The shares of toxic texts with both terms, one of them and none are
    compared: without an interaction, both and none add up to the same as the
    two with one.  Only differences that chance would hardly show among all
    pairs count, the clearest first.
    """
    terms = np.array(sorted(terms), np.int64)
    toxic = np.asarray(toxic, float)
    if len(terms) < 2 or not len(toxic) or toxic.min() == toxic.max():
        return []
    # A bit per text for each term, so that counting common texts takes little memory.
    every = text_bits(texts, terms)
    marked = text_bits([texts[i] for i in np.flatnonzero(toxic == 1)], terms)
    n, seen = [np.bitwise_count(bits).sum(axis=1, dtype=int) for bits in (every, marked)]
    share = toxic.mean()
    least = 2 * np.log(len(terms) ** 2) + 10
    found = []
    for i in range(len(terms) - 1):
        rest = slice(i + 1, None)
        both, both_toxic = [np.bitwise_count(bits[i] & bits[rest]).sum(axis=1, dtype=int) for bits in (every, marked)]
        counts = np.stack([both, n[i] - both, n[rest] - both, len(toxic) - n[i] - n[rest] + both])
        toxic_counts = np.stack([both_toxic, seen[i] - both_toxic, seen[rest] - both_toxic,
                                 toxic.sum() - seen[i] - seen[rest] + both_toxic])
        shares = toxic_counts / np.maximum(counts, 1)
        gap = shares[0] - shares[1] - shares[2] + shares[3]
        # Each share varies by chance as its own value or the overall one allows, whichever is more.
        spread = np.maximum(shares * (1 - shares), share * (1 - share)) / np.maximum(counts, 1)
        clear = np.where(counts.min(axis=0) >= 5, gap ** 2 / spread.sum(axis=0), 0)
        found += [(-float(clear[j]), int(terms[i]), int(terms[i + 1 + j])) for j in np.flatnonzero(clear > least)]
    return [(a, b) for _, a, b in sorted(found)[:most]]


def fit_machine(texts: list[np.ndarray], toxic: np.ndarray, terms: list[int], factors: int = FACTORS, epochs: int = 30,
                rate: float = 0.02, decay: float = 1e-5, seed: int = 5) -> FactorizationMachine:
    """Fit to sets of hashed terms and their 0/1 labels by Adam on small batches; other ``terms`` are left out.

    Without rows of both labels every text gets the share of toxic rows (0 without rows).
    """
    toxic = np.asarray(toxic, float)
    if not len(toxic) or toxic.min() == toxic.max():
        certain = 30.0 if len(toxic) and toxic[0] else -30.0
        return FactorizationMachine(np.zeros(0, np.int64), certain, np.zeros(0), np.zeros((0, factors)))
    kept = np.array(sorted(terms), np.int64)
    bits = text_bits(texts, kept).view(np.uint8)
    rng = np.random.default_rng(seed)
    # One row per term: its weight, then its factors; the last row's first column is the bias.
    p = np.zeros((len(kept) + 1, 1 + factors), np.float32)
    p[:-1, 1:] = rng.normal(0, 0.01, (len(kept), factors))
    p[-1, 0] = np.log(toxic.mean() / (1 - toxic.mean()))
    m, s, step = np.zeros_like(p), np.zeros_like(p), 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for batch in np.array_split(order, -(-len(order) // 256)):
            x = np.ascontiguousarray((bits[:, batch // 8] >> (batch % 8).astype(np.uint8) & 1).T, np.float32)
            v = p[:-1, 1:]
            sums = x @ v
            z = p[-1, 0] + x @ p[:-1, 0] + ((sums ** 2).sum(axis=1) - x @ (v ** 2).sum(axis=1)) / 2
            error = ((1 / (1 + np.exp(-np.clip(z, -30, 30))) - toxic[batch]) / len(batch)).astype(np.float32)
            g = decay * p
            g[:-1, 0] += x.T @ error
            g[:-1, 1:] += x.T @ (error[:, None] * sums) - (x.T @ error)[:, None] * v
            g[-1, 0] = error.sum()
            g[-1, 1:] = 0
            step += 1
            m = 0.9 * m + 0.1 * g
            s = 0.999 * s + 0.001 * g ** 2
            p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return FactorizationMachine(kept, float(p[-1, 0]), p[:-1, 0].astype(float), p[:-1, 1:].astype(float))


def learn_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> FactorizationMachine:
    """Fit a machine to the texts of ``docs`` with a 0/1 ``toxic`` in ``labels``.

    At most ``rows`` labelled rows, chosen by a hash of their ids, are fetched,
    each with its most telling and most frequent terms only; that bounds the
    memory of the fit.  The machine keeps the terms that tell most by themselves
    and those of pairs that tell something only together.
    Null ids and labels are left out; an id with several labels counts as toxic
    if one of them says so.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id")
                    .agg(F.max("toxic").alias("_toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    labelled = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").limit(rows)
                               .select(hashed_terms(F.col("text")).alias("terms"), F.col("_toxic").alias("toxic")),
                           "labelled_terms")
    terms, frequent = telling_terms(labelled), frequent_terms(labelled)
    known = F.lit(np.array(sorted({*terms, *frequent}), np.int32))
    train = labelled.select(F.array_intersect("terms", known).alias("terms"), "toxic").toArrow()
    texts = []
    for chunk in train["terms"].chunks:
        texts += np.split(chunk.flatten().to_numpy(), np.diff(chunk.offsets).cumsum())[:-1]
    toxic = train["toxic"].to_numpy().astype(float)
    pairs = telling_pairs(texts, toxic, frequent)
    return fit_machine(texts, toxic, list({*terms, *(t for pair in pairs for t in pair)}))


def toxicity_score(text: Column, machine: FactorizationMachine) -> Column:
    """Probability that a text is toxic; null and empty texts get that of a text without terms."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for terms in batches:
            yield pd.Series(machine.score(list(terms)))

    return score(hashed_terms(text))


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, which no model learns from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, held_out, score and predicted, by a machine fitted to the rows not held out.

    A null doc_id is not held out.
    """
    machine = learn_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                         toxicity_score(F.col("text"), machine).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents."""
    return score_documents(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "labels"))

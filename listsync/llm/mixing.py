"""Mixing overlapping sources to target weights.

A document may belong to several sources.  Documents are aggregated by their
membership pattern (the set of sources they belong to), and a minimum-cost flow
routes each pattern's words to the quotas of its sources.  Taking a document
again costs more each time, so the flow repeats text only where a quota cannot
be met otherwise.  The flow says how many words of a pattern the mix takes;
which documents give them follows from a seeded hash: every document is taken
the whole number of times, and a seeded part of them once more.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listsync.llm.corpus import read_corpus, word_count

SPACE = 1 << 32  # documents lie at a seeded place in this range
SLICES = 256     # slices counted in one pass over the documents
FILL_ROWS = 4000  # documents among which the exact fill of a pattern's last words is chosen


def source_targets(sizes: dict[str | None, int], weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> dict[str | None, float]:
    """Words wanted from each source.

    Sources by code point (null last) get the repeating ``weights`` and divide
    ``share`` times all words.  A target stops at ``most`` times the source's
    size; what is above is divided again among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    left = share * sum(sizes.values())
    while open_sources := [s for s in order if s not in targets]:
        unit = left / sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if unit * weight[s] > most * sizes[s]]
        if not full:
            return targets | {s: unit * weight[s] for s in open_sources}
        for s in full:
            targets[s] = most * sizes[s]
            left -= targets[s]
    return targets


def route_words(patterns: dict[str, tuple[Sequence[str | None], int]], targets: dict[str | None, float],
                max_copies: int) -> dict[str, dict[str | None, int]]:
    """Words that each pattern gives to each of its sources, at least cost.

    ``patterns`` maps a pattern to its sources and its words.  The n-th copy of
    a word costs n, so costs are convex.  Successive cheapest paths: a path
    leads from a pattern with words left at the lowest copy, over patterns that
    hand a quota on, to a source whose target is not met.
    """
    quota = {s: round(t) for s, t in targets.items()}
    flow: dict[str, dict[str | None, int]] = {p: dict.fromkeys(sources, 0) for p, (sources, _) in patterns.items()}
    members: dict[str | None, list[str]] = {}
    for p, (sources, _) in patterns.items():
        for s in sources:
            members.setdefault(s, []).append(p)
    for copy in range(1, max_copies + 1):
        for start, (_, words) in patterns.items():
            while (room := copy * words - sum(flow[start].values())) > 0:
                came: dict[tuple[str, str | None], tuple[str, str | None] | None] = {}
                queue, seen, end = [(start, None)], {start}, None
                while queue and end is None:
                    at, previous = queue.pop(0)
                    for s in flow[at]:
                        if (at, s) in came:
                            continue
                        came[at, s] = previous
                        if quota.get(s, 0) > 0:
                            end = (at, s)
                            break
                        for other in members[s]:
                            if other not in seen and flow[other][s] > 0:
                                seen.add(other)
                                queue.append((other, (at, s)))
                if end is None:
                    break
                path = [end]
                while came[path[-1]] is not None:
                    path.append(came[path[-1]])
                # Each later pattern on the path gives up its flow to the source before it.
                given_up = [(after[0], before[1]) for after, before in zip(path, path[1:])]
                amount = min([room, quota[end[1]], *(flow[p][s] for p, s in given_up)])
                for p, s in path:
                    flow[p][s] += amount
                for p, s in given_up:
                    flow[p][s] -= amount
                quota[end[1]] -= amount
    return flow


def choose_fill(sizes: list[int], wanted: int) -> list[bool]:
    """Which of the documents, in seeded order, together have close to ``wanted`` words.

    Documents are taken in order up to the first that does not fit, then the
    largest of the rest that still fit.  Beyond half of the words the ones left
    out are chosen instead, so that many documents remain to close the gap.
    """
    total = sum(sizes)
    if 2 * wanted > total:
        return [not out for out in choose_fill(sizes, max(0, total - wanted))]
    taken, left, at = [False] * len(sizes), wanted, 0
    while at < len(sizes) and sizes[at] <= left:
        taken[at] = True
        left -= sizes[at]
        at += 1
    for i in sorted(range(at, len(sizes)), key=lambda i: -sizes[i]):
        if sizes[i] <= left:
            taken[i] = True
            left -= sizes[i]
    return taken


def _narrow(slices: pd.DataFrame, wanted: int) -> dict:
    """The smallest run of slices around the one where the running words reach ``wanted``
    that holds FILL_ROWS documents, or all."""
    slices = slices.sort_values("slice").reset_index(drop=True)
    running = slices.words.cumsum()
    lo = hi = min(int((running < wanted).sum()), len(slices) - 1)
    while slices.n[lo:hi + 1].sum() < FILL_ROWS and (lo > 0 or hi < len(slices) - 1):
        lo, hi = max(0, lo - 1), min(len(slices) - 1, hi + 1)
    before = int(slices.words[:lo].sum())
    return {"first": int(slices.slice[lo]), "last": int(slices.slice[hi]), "before": before,
            "n": int(slices.n[lo:hi + 1].sum())}


def mix_sources(docs: DataFrame, sources: Column, size: Column, key: Column, weights: Sequence[float] = (5, 2, 1),
                share: float = 1.5, max_copies: int = 2, seed: int = 17) -> DataFrame:
    """``docs`` with mix_size, mix_source_size, mix_target, mix_copies and mix_for.

    ``sources`` is the array of sources a row belongs to (a null entry is a
    source of its own; null and empty arrays count as that source), ``size`` its
    words and ``key`` what identifies it; rows of equal key and size are taken
    together.  mix_copies says how often the mix takes the row (0 to
    ``max_copies``), mix_for the source whose quota each copy fills.
    mix_source_size and mix_target are sums over the row's sources.  Columns of
    these names in ``docs`` are replaced.  Without rows or words nothing is
    taken.  One row per pattern and slice reaches the driver; the number of
    patterns must be small, not that of the documents.
    """
    spark = docs.sparkSession
    members = F.when(F.size(sources) > 0, F.array_sort(F.array_distinct(sources))).otherwise(
        F.array(F.lit(None).cast("string")))
    place = F.pmod(F.xxhash64(F.lit(seed), key, size), F.lit(SPACE))
    rows = docs.withColumns({"mix_size": size, "_members": members, "_place": place})
    rows = rows.withColumn("_pattern", F.to_json("_members"))

    first = (rows.groupBy("_pattern", F.expr(f"_place div {SPACE // SLICES}").alias("slice"))
                 .agg(F.sum("mix_size").alias("words"), F.count(F.lit(1)).alias("n"),
                      F.first("_members").alias("members")).toPandas())
    patterns = {p: (list(g.members.iloc[0]), int(g.words.sum())) for p, g in first.groupby("_pattern")}
    sizes: dict[str | None, int] = {}
    for names, words in patterns.values():
        for s in names:
            sizes[s] = sizes.get(s, 0) + words
    targets = source_targets(sizes, weights, share, max_copies)
    flow = route_words(patterns, targets, max_copies)

    plan, open_slices = {}, dict(list(first.groupby("_pattern")))
    for p, (names, words) in patterns.items():
        taken = sum(flow[p].values())
        whole, part = divmod(taken, words) if words else (0, 0)
        plan[p] = {"whole": whole, "part": part, "lo": 0, "width": SPACE // SLICES, "before": 0, "end": SPACE}
    while open_slices:
        narrowed = {}
        for p, slices in open_slices.items():
            x = plan[p]
            z = _narrow(slices, x["part"] - x["before"])
            x["end"] = x["lo"] + (z["last"] + 1) * x["width"]
            x["lo"] += z["first"] * x["width"]
            x["before"] += z["before"]
            if z["n"] > 4 * FILL_ROWS and x["end"] - x["lo"] > SLICES:
                x["width"] = -(-(x["end"] - x["lo"]) // SLICES)
                narrowed[p] = x
        if not narrowed:
            break
        zones = spark.createDataFrame([(p, x["lo"], x["end"], x["width"]) for p, x in narrowed.items()],
                                      "_pattern string, _lo long, _end long, _width long")
        finer = (rows.join(F.broadcast(zones), "_pattern").where("_place >= _lo and _place < _end")
                     .groupBy("_pattern", F.expr("(_place - _lo) div _width").alias("slice"))
                     .agg(F.sum("mix_size").alias("words"), F.count(F.lit(1)).alias("n")).toPandas())
        open_slices = dict(list(finer.groupby("_pattern")))

    def shares(p: str) -> list[tuple[float, str | None]]:
        total, running, out = sum(flow[p].values()) or 1, 0, []
        for s, n in flow[p].items():
            running += n
            out.append((running / total, s))
        return out

    table = spark.createDataFrame(
        [(p, x["whole"], x["part"] - x["before"], x["lo"], x["end"], sum(sizes[s] for s in patterns[p][0]),
          float(sum(targets[s] for s in patterns[p][0])), shares(p)) for p, x in plan.items()],
        "_pattern string, _whole int, _wanted long, _lo long, _end long, mix_source_size long, mix_target double, "
        "_shares array<struct<upto: double, source: string>>")
    planned = rows.drop("mix_source_size", "mix_target").join(F.broadcast(table), "_pattern", "left")

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["_place", "mix_size"]).reset_index(drop=True)
        keep = choose_fill([int(n) for n in group.words], int(group._wanted.iloc[0]))
        return group.loc[keep, ["_pattern", "_place", "mix_size"]]

    # At most about 4 * FILL_ROWS places for each of the few patterns.
    filled = (planned.where("_place >= _lo and _place < _end and mix_size > 0")
                     .groupBy("_pattern", "_place", "mix_size").agg(F.sum("mix_size").alias("words"),
                                                                    F.first("_wanted").alias("_wanted"))
                     .groupBy("_pattern").applyInPandas(fill, "_pattern string, _place long, mix_size long")
                     .withColumn("_fills", F.lit(1)))
    once_more = F.when(F.col("_place") < F.col("_lo"), 1).otherwise(F.coalesce("_fills", F.lit(0)))
    copies = F.when(F.col("mix_size") > 0, F.col("_whole") + once_more).otherwise(0).cast("int")
    draw = F.expr(f"transform(sequence(1, mix_copies), c -> element_at(filter(_shares, s -> s.upto > "
                  f"pmod(xxhash64({seed}, _place, c), 1000003) / 1000003D), 1).source)")
    return (planned.join(F.broadcast(filled), ["_pattern", "_place", "mix_size"], "left")
                   .withColumn("mix_copies", copies)
                   .withColumn("mix_for", F.when(F.col("mix_copies") > 0, draw).otherwise(F.expr("array()")))
                   .select(*[c for c in docs.columns if not c.startswith("mix_")], "mix_size", "mix_source_size",
                           "mix_target", "mix_copies", "mix_for"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix of a documents table by its source column, sizes in words."""
    return mix_sources(docs, F.array("source"), word_count(F.col("text")), F.col("doc_id"))


def document_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes of it."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mix_documents(docs).select(
        "doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"), (F.col("mix_size") * F.col("mix_copies")).alias("taken"),
        "source", F.col("mix_copies").alias("copies"))

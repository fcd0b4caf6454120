"""Mixing, packing, archives, near duplicates and vector search on small rows made up for these tests."""

import hashlib
import io
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import EqualTo
from pyspark.sql.types import StructType

import corpus_pipeline
from listsync.llm.mixing import mix_documents, mix_sources, route_words, source_targets
from listsync.llm.components import thinned_links
from listsync.llm.near_duplicates import mixed_buckets, near_duplicate_classes, shingle_sets, sketches, with_first
from listsync.llm.near_vectors import near_vector_classes
from listsync.llm.nearest_vectors import nearest_vectors
from listsync.llm.packing import LENGTHS, fill_sequences, pack_documents, pack_pieces, packed_documents_job, sequence_cost
from listsync.llm.token_counts import default_tokenizer_file, document_token_counts
from listsync.llm.warc import WarcReader, archive_records, read_archived_pages, read_records, record_bytes, register_warc
from listsync.session import fresh_dir


def least_reachable(ids, links):
    """Least id of each id's component, by plain union."""
    parent = {i: i for i in ids}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


def test_targets_stop_at_twice_a_source():
    targets = source_targets({"b": 100, "a": 10, None: 100})
    assert targets["a"] == 20 and sum(targets.values()) == pytest.approx(315)
    assert targets["b"] == pytest.approx(2 * targets[None] if 2 * targets[None] <= 200 else 200)


def test_flow_repeats_only_where_quotas_need_it():
    patterns = {"x": (["a", "b"], 100), "y": (["a"], 100)}
    flow = route_words(patterns, {"a": 100, "b": 100}, 2)
    assert flow == {"x": {"a": 0, "b": 100}, "y": {"a": 100}}
    assert sum(route_words(patterns, {"a": 50, "b": 180}, 2)["x"].values()) == 180


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, f"s{i % 3}" if i % 10 else None, " ".join(["w"] * rng.choice([0, 3, 40, 400, 5000])), 1) for i in range(600)]
    docs = spark.createDataFrame(rows + rows[:5], "doc_id long, source string, text string, mix_size int")
    mixed = mix_documents(docs).toPandas()
    assert len(mixed) == 605 and mixed.mix_copies.between(0, 2).all()
    taken = (mixed.mix_size * mixed.mix_copies).groupby(mixed.source.fillna("-")).sum()
    target = mixed.mix_target.groupby(mixed.source.fillna("-")).first()
    assert (abs(taken - target) <= 0.01 * target).all()
    assert mix_documents(docs.limit(0)).count() == 0


def test_mix_of_overlapping_sources(spark):
    docs = spark.range(3000).select("id", F.when(F.col("id") % 3 == 0, F.array(F.lit("a"), F.lit("b")))
                                    .otherwise(F.array(F.when(F.col("id") % 3 == 1, "a").otherwise("b"))).alias("sources"))
    mixed = mix_sources(docs, F.col("sources"), F.lit(10).cast("long"), F.col("id"), weights=(3, 1), share=0.5)
    drawn = {r.s: r["count"] for r in mixed.select(F.explode("mix_for").alias("s")).groupBy("s").count().collect()}
    assert drawn["a"] == pytest.approx(3 * drawn["b"], rel=0.15)


def test_packing_places_every_word_once(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice([0, 1, 7, 300, 1024, 5000, 20_000])) for i in range(400)] + [(1, 300), (1, 300), (900, None)]
    docs = spark.createDataFrame(rows, "doc_id long, words long")
    packed = pack_documents(docs, F.col("words"), shard=200_000).toPandas()
    assert packed["size"].sum() == sum(n or 0 for _, n in rows)
    inside = packed[packed.sequence.notna()].sort_values(["sequence", "offset"])
    ends = inside.offset + inside["size"]
    same = inside.sequence.eq(inside.sequence.shift())
    assert (inside.offset[same] == ends.shift()[same]).all() and (ends <= inside.sequence_length).all()
    used = ends.groupby(inside.sequence).max()
    for n, length in zip(used, inside.groupby("sequence").sequence_length.first()):
        assert length == min(x for x in LENGTHS if x >= n)
    assert pack_documents(docs.limit(0), F.col("words")).count() == 0


def cheapest_packing(sizes):
    """Least total cost over all ways to share out the pieces."""
    every = (1 << len(sizes)) - 1
    totals = [sum(n for i, n in enumerate(sizes) if chosen >> i & 1) for chosen in range(every + 1)]
    costs = [next((sequence_cost(n) for n in LENGTHS if n >= t), float("inf")) for t in totals]
    best = [0.0] * (every + 1)
    for chosen in range(1, every + 1):
        first = chosen & -chosen
        rest = others = chosen ^ first
        best[chosen] = costs[first] + best[rest]
        while others:
            best[chosen] = min(best[chosen], costs[others | first] + best[rest ^ others])
            others = (others - 1) & rest
    return best[every]


def test_packing_is_close_to_the_cheapest():
    rng = np.random.default_rng(3)
    ratios, shortest = [], []
    for _ in range(40):
        sizes = sorted(rng.integers(100, 1500, 8).tolist(), reverse=True)
        best = cheapest_packing(sizes)
        sequences, offsets, lengths = pack_pieces(sizes)
        ends = {}
        for sequence, offset, size in sorted(zip(sequences, offsets, sizes)):
            assert offset == ends.get(sequence, 0)
            ends[sequence] = offset + size
        assert all(ends[i] <= n for i, n in enumerate(lengths))
        ratios.append(sum(map(sequence_cost, lengths)) / best)
        shortest.append(fill_sequences(sizes, LENGTHS, False)[0] / best)
    assert all(a <= b + 1e-9 for a, b in zip(ratios, shortest))
    assert np.mean(ratios) < 1.03 < np.mean(shortest)
    assert pack_pieces([600] * 3)[2] == [2048] and pack_pieces([]) == ([], [], [])


def test_packed_sequences_hold_no_more_tokens_than_their_length(spark, tmp_path):
    texts = ["unforeseeable Überraschungen, naturalmente! " * n for n in (3, 100, 200, 900)] + ["", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    tokens = {r.doc_id: r.n_tokens for r in document_token_counts(docs, default_tokenizer_file()).collect()}
    packed = packed_documents_job(spark, str(tmp_path)).toPandas()
    assert packed.groupby("doc_id")["size"].sum().to_dict() == tokens
    assert (packed.groupby("sequence")["size"].sum() <= packed.groupby("sequence").sequence_length.first()).all()


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_archived_pages_come_back(spark, compression):
    register_warc(spark)
    long, other = "<p>é" * 40, "WARC/1.1\r\n\r\n" * 20
    rows = [(5, "u5", long), (2, "u\r\n2", long), (9, None, long), (3, "u", other), (4, "u", "short"), (6, "u", "short"),
            (7, "u", None), (8, "u", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = fresh_dir(spark, "archive_test")
    archive_records(pages).write.format("warc").option("compression", compression).mode("append").save(folder)
    back = {r.page_id: r for r in read_archived_pages(spark, folder).collect()}
    assert set(back) == {r[0] for r in rows}
    for page, _, text in rows:
        data = (text or "").encode()
        assert (back[page].payload_bytes, back[page].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        revisit = page in (5, 9)
        assert (back[page].record_type, back[page].refers_to) == (("revisit", 2) if revisit else ("response", None))


def test_archives_date_their_records_and_skip_unwanted_payloads(spark):
    register_warc(spark)
    folder = fresh_dir(spark, "archive_test")
    pages = spark.createDataFrame([(1, "a", "x" * 500), (1, "a", "x" * 500), (2, "b", "x" * 500), (None, "c", "x" * 500)],
                                  "page_id long, url string, html string")
    archive_records(pages).write.format("warc").mode("append").save(folder)
    found = spark.read.format("warc").load(folder)
    kinds = found.groupBy("record_type").count().collect()
    assert {r.record_type: r["count"] for r in kinds} == {"response": 3, "revisit": 1}
    assert found.where(F.col("record_date").rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$")).count() == 4
    archive_records(pages.limit(0)).write.format("warc").mode("append").save(fresh_dir(spark, "archive_test"))

    class Counted(io.BytesIO):
        taken = 0

        def read(self, n=-1):
            self.taken += n
            return super().read(n)

    records = b"".join(record_bytes({"record_id": str(i), "record_type": kind, "payload": b"y" * 1000})
                       for i, kind in enumerate(["response", "resource", "response"]))
    reader = WarcReader(StructType(), {})
    other = EqualTo(("payload_length",), 1000)
    assert list(reader.pushFilters([EqualTo(("record_type",), "resource"), other])) == [other]
    for with_payload, taken in ((True, 1000), (False, 0)):
        stream = Counted(records)
        assert [r["record_id"] for r in read_records(stream, reader.wanted, with_payload)] == ["1"]
        assert stream.taken == taken


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(500)]
    texts = [None, "", " \n", "one two", "One  TWO", "one two three"]
    for _ in range(25):
        base = rng.choices(words, k=rng.choice([6, 40, 200, 900]))
        for _ in range(4):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    sets = [set(zip(*[w[i:] for i in range(min(5, len(w)))])) for w in ((t or "").lower().split() for t in texts)]
    links = [(i, j) for j in range(len(sets)) for i in range(j)
             if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    expected = least_reachable(range(len(texts)), links)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, kept int")
    rows = near_duplicate_classes(docs).collect()
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(s) for i, s in enumerate(sets)}
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_loose_copies_of_one_text_equal_brute_force(spark):
    """Many copies with few to many changed words share buckets without being linked."""
    rng = random.Random(8)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(240):
        copy = list(base[:rng.choice([120, 120, 100])])
        for _ in range(i % 9):
            copy[rng.randrange(len(copy))] = rng.choice(["x", "y", f"z{i}"])
        texts.append(" ".join(copy))
    sets = [set(zip(*[t.split()[i:] for i in range(5)])) for t in texts]
    links = [(i, j) for j in range(len(sets)) for i in range(j) if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    expected = least_reachable(range(len(texts)), links)
    assert 10 < len(set(expected.values())) < 200
    rows = near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == expected


def test_sketches_merge():
    a, b = shingle_sets([" ".join(f"a{i}" for i in range(300)), " ".join(f"b{i}" for i in range(20))])
    one, two, union = sketches([a, b, np.union1d(a, b)])
    assert (np.maximum(one, two) == union).all()


def vectors_with_copies(n=300, dimensions=24):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(n, dimensions))
    x[100:160] = x[0] + rng.normal(size=(60, dimensions)) * 0.05
    x[160:200] = x[1] + rng.normal(size=(40, dimensions)) * 0.3
    x[200:220] = 2 * x[2]
    rows = [(i, v) for i, v in enumerate(x.tolist())]
    odd = [None, [], [0.0] * dimensions, [float("nan")] * dimensions, [None] * dimensions, [1.0], [float("inf")] * dimensions]
    return x, rows + [(n + i, v) for i, v in enumerate(odd)]


def test_near_vectors_equal_brute_force(spark):
    x, rows = vectors_with_copies()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    expected = least_reachable(range(len(rows)), [(a, b) for a, b in zip(*np.nonzero(near)) if a != b])
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = near_vector_classes(frame).collect()
    assert {r.vec_id: r.n_links for r in found} == {i: int(near[i].sum()) - 1 if i < len(x) else 0 for i in range(len(rows))}
    assert {r.vec_id: r.component_id for r in found} == expected
    assert near_vector_classes(frame.limit(0)).count() == 0


def test_nearest_vectors_find_most_neighbours(spark):
    x, rows = vectors_with_copies(2000)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(frame, F.col("vec_id") % 50 == 0).toPandas()
    queries = range(0, 2000, 50)
    assert sorted(set(found.query_id)) == list(queries) and (found.groupby("query_id").size() == 5).all()
    hits = 0
    for q in queries:
        score = unit @ unit[q]
        score[q] = -2
        best = found[found.query_id == q].sort_values("rank")
        assert np.allclose(best.score, score[best.vec_id]) and best.score.is_monotonic_decreasing
        hits += (best.score >= np.sort(score)[-5] - 1e-12).sum()
    assert hits >= 0.9 * 5 * len(queries)
    assert nearest_vectors(frame.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_vectors_of_every_length_are_compared(spark):
    _, rows = vectors_with_copies()
    short = [(1000 + i, v) for i, v in enumerate([[1.0, 2.0, 3.0]] * 3 + [[3.0, -1.0, 0.5], [1.0, 2.1, 3.0, 4.0]])]
    frame = spark.createDataFrame(rows[:60] + short, "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vector_classes(frame).collect()}
    assert [found[i] for i, _ in short] == [(2, 1000)] * 3 + [(0, 1003), (0, 1004)]
    nearest = nearest_vectors(frame, F.col("vec_id").isin(0, 1000, 1004)).orderBy("query_id", "rank").collect()
    assert [r.vec_id for r in nearest if r.query_id == 1000] == [1001, 1002, 1003]
    assert len([r for r in nearest if r.query_id == 0]) == 5 and not [r for r in nearest if r.query_id == 1004]


def test_one_row_of_each_copy_stays(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(1, text), (1, text), (2, text), (None, text), (None, "some other words"), (None, "some other words"), (3, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(r.text for r in left) == sorted([text, "some other words", "alone"])


def test_pipeline_stages_hand_documents_on(spark, tmp_path):
    clean = [f"text{i} " + " ".join(f"w{i}x{k}" for k in range(30)) for i in range(60)]
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate([*clean, clean[0], None, ""])]
    rows += [(100 + i, f"nasty fool number{i} " + clean[i % 60][:60], "en", "s0", 1) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(r[0], int(r[0] >= 100)) for r in rows], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    at = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        at = stage(spark, at, str(tmp_path))
        assert at.columns == docs.columns
        ids = {r.doc_id for r in at.select("doc_id").collect()}
        assert all(i < 100 for i in ids)
        if name == "near duplicates":
            assert ids == set(range(60)) | {61, 62}
    assert corpus_pipeline.run(spark, str(tmp_path)).where("size > 0").count() >= 30


def test_links_of_a_group_are_thinned_to_about_one_a_member(spark):
    """Each member was linked with several others; all stay connected."""
    rng = random.Random(2)
    for n in (100, 400):
        links = {(rng.randrange(min(i, 30)), i) for i in range(1, n) for _ in range(8)}
        thin = [tuple(r) for r in thinned_links(spark.createDataFrame(sorted(links), "a long, b long")).collect()]
        assert least_reachable(range(n), thin) == least_reachable(range(n), links)
        assert len(thin) < n + 300 < len(links) or n == 100


def test_the_same_copy_stays_however_rows_are_stored(spark):
    """Columns whose names the stages might use themselves come through."""
    copy = " ".join(f"word{i}" for i in range(40))
    rows = [(None, copy, "web", 1, "a"), (9, copy, "web", 2, "b"), (3, copy, "books", 3, "c"), (3, copy, "books", 4, "d"),
            (5, None, None, 5, "e"), (6, "", "web", 6, "f"), (7, "quite another text", "web", 7, "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mix_note int, _row string")
    kept = [sorted(map(str, corpus_pipeline.drop_near_duplicates(spark, part, "").collect()))
            for part in (docs.coalesce(1), docs.orderBy(F.desc("mix_note")).repartition(4))]
    assert kept[0] == kept[1] and len(kept[0]) == 4 and "doc_id=3" in kept[0][0]
    mixed = corpus_pipeline.mix_to_targets(spark, docs, "")
    assert mixed.columns == docs.columns and mixed.count() > 0
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, docs.limit(0), "").count() == 0


def test_stages_hand_long_texts_to_python_a_few_at_a_time(spark):
    texts = spark.range(0, 400, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 10_000).alias("text"))

    def characters(batches):
        for batch in batches:
            yield pd.DataFrame({"rows": [len(batch)], "characters": [batch.text.str.len().sum()]})

    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None)
    try:
        stage = corpus_pipeline.in_small_batches(lambda spark, docs, _: docs.mapInPandas(characters, "rows long, characters long"))
        seen = stage(spark, texts, "").collect()
    finally:
        if before is None:
            spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
        else:
            spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", before)
    assert sum(r.rows for r in seen) == 400 and max(r.characters for r in seen) < 3_000_000


def test_buckets_are_compared_with_the_document_that_meets_most_others(spark):
    members = spark.createDataFrame([(1, 10, 3), (1, 20, 3), (1, 30, 3), (2, 20, 2), (2, 40, 2), (3, 30, 2), (3, 50, 2), (4, 30, 2),
                                     (4, 60, 2)], "bucket long, id long, n long")
    first = {r.bucket: r.first for r in with_first(members).collect()}
    assert first == {1: 30, 2: 20, 3: 30, 4: 30}


def test_pairs_across_start_outside_the_largest_component(spark):
    placed = spark.createDataFrame([(1, 1, 1), (1, 2, 2), (1, 3, 2), (1, 4, 2), (2, 5, 5), (2, 6, 5)],
                                   "bucket long, id long, component long")
    rows = mixed_buckets(placed).collect()
    assert sorted(r.id for r in rows) == [1, 2, 3, 4] and {r.main for r in rows} == {2}

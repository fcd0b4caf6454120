"""Conversation repair, word encoding and dataset manifests on small rows made up for these tests."""

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from listsync.llm.manifest import build_manifest, folded_root, inclusion_proofs, proof_digest, row_digest
from listsync.llm.turn_repair import (cheapest_edits, conversation_digests, conversation_repairs, message_faults,
                                      repaired_conversations)
from listsync.llm.word_codec import decode_documents, encode_documents, frequent_words, word_counts

NEXT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def every_edit(messages, state=0, left=2):
    """Cost and letters of all edits with at most ``left`` insertions in a row."""
    if not messages and state in (0, 3):
        yield 0, ""
    if left:
        for role in {"u", "a"} & set(NEXT[state]):
            yield from ((c + 2, "I" + e) for c, e in every_edit(messages, NEXT[state][role], left - 1))
    if messages:
        m, rest = messages[0], messages[1:]
        yield from ((c + 3, "D" + e) for c, e in every_edit(rest, state))
        if m != "x":
            cut = m.isupper()
            if m.lower() in NEXT[state]:
                yield from ((c + cut, "K" + e) for c, e in every_edit(rest, NEXT[state][m.lower()]))
            for role in {"u", "a"} & set(NEXT[state]):
                yield from ((c + 2 + cut, "R" + e) for c, e in every_edit(rest, NEXT[state][role]))


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(1)
    for _ in range(300):
        messages = "".join(rng.choice("suaSUAxoO") for _ in range(rng.randrange(5)))
        assert cheapest_edits(messages) == min(every_edit(messages))
    assert cheapest_edits("us" * 2000)[0] > 0


def test_a_damaged_conversation_is_repaired(spark):
    """Chat turns made up for the test: one lost, one repeated, one blank, one cut, one of an unknown speaker."""
    said = [(1, None, "system", "Be kind."), (1, 1, "user", "Hi there!"), (1, 1, "user", "Hi there!"), (1, 2, None, "Hello."),
            (1, 4, "user", "  \t"), (1, 5, "user", "Why is"), (1, 6, "assistant", "Because."), (2, 1, "user", None),
            (None, 3, "assistant", "Alone."), (3, None, None, None)]
    turns = spark.createDataFrame([(*s, "x") for s in said], "conv_id int, turn int, role string, text string, place string")
    faults = message_faults(turns)
    repairs = conversation_repairs(faults)
    found = {r.conv_id: r for r in repairs.collect()}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (1, 1, 1, 1, 4)
    assert (one.cost, one.audit) == (3 + 2 + 3 + 1, "KKDRDKK")
    assert (found[2].audit, found[3].audit, found[3].gaps) == ("D", "D", 0)
    assert (found[None].cost, found[None].audit) == (2, "IK")
    repaired = repaired_conversations(faults, repairs)
    lines = ["system:Be kind.", "user:Hi there!", "assistant:Hello.", "user:Why is", "assistant:Because."]
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repaired).collect()}
    assert digests[1] == sha("\n".join(lines)) and 2 not in digests
    assert conversation_repairs(message_faults(turns.limit(0))).count() == 0


TEXTS = ["Plain words, isn't it?", "", None, "  two  spaces\n\n\tand tabs ", "<|endoftext|>a<|endoftext|> b<|endoftext|><|endoftext|>",
         "½ x² \x1c\x85 é", "日本語 テスト हिन्दी ١٢٣", "\U0001F600 unseenwordzzz " * 3, "word " * 300_000, "Plain words, isn't it?"]


@pytest.mark.parametrize("limit", [400_000, 3, 0])
def test_codes_equal_the_library(spark, limit):
    """Whether all words, few or none are in the table."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    rows = decode_documents(encode_documents(docs, file, limit), file).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        assert r.ids == library.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded == (r.text or "") == library.decode(r.ids, skip_special_tokens=False)
    assert encode_documents(docs.limit(0), file).count() == 0


def test_decoding_any_ids(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids = spark.createDataFrame([([447],), ([2637, None, 99],), ([50256, 60000, -1],), ([],), (None,)], "ids array<int>")
    assert [r.decoded for r in decode_documents(ids, file).collect()] == ["�", ".'�", "<|endoftext|>", "", None]


def test_the_most_frequent_words_fill_the_table(spark):
    counts = word_counts(spark.createDataFrame([("a a a b b c c d",), (None,)], "text string"))
    words = lambda n: sorted(r.word for r in frequent_words(counts, n).collect())
    assert words(1) == [] == words(0) and words(3) == [" a", " b", " c"] and len(words(9)) == 5


def tree(nodes):
    """Root of a list of digests and, per leaf, the digests left and right of its way up."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, i in zip(ways, range(len(at))):
            start = at[i] // 8 * 8
            way.append(("".join(nodes[start:at[i]]), "".join(nodes[at[i] + 1:start + 8])))
            at[i] //= 8
        nodes = [sha("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], ways


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 74, None: 9, "": 1, "é": 8, "de": 65}])
def test_manifest_equals_a_tree_built_by_hand(spark, sizes):
    rows = [(i if i % 5 else None, part, f"text {i}") for part, n in sizes.items() for i in range(n)]
    rows += rows[:1]
    leaves = (spark.createDataFrame(rows, "doc_id long, part string, tree string").repartition(3)
                   .withColumn("leaf", row_digest(F.col("doc_id"), F.col("tree"))))
    manifest = build_manifest(leaves, "part", ["doc_id"])
    got = {}
    for r in inclusion_proofs(manifest).withColumn("sum", proof_digest(F.col("proof"))).withColumn(
            "up", folded_root(F.col("row.leaf"), F.col("proof"))).collect():
        got.setdefault(r.row.part, []).append((r["rank"], r.row.leaf, r.subroot, r["sum"], r.up))
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    parts = {}
    for doc_id, part, text in rows:
        parts.setdefault(part, []).append((doc_id is not None, doc_id or 0, sha(field(doc_id) + field(text))))
    names = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    grown = [tree([leaf for *_, leaf in sorted(parts[p])]) for p in names]
    root, above = tree([subroot for subroot, _ in grown])
    assert manifest.root == root
    for name, (subroot, ways), top in zip(names, grown, above):
        want = [(i, leaf[2], subroot, sha("".join(a + b for a, b in way + top)), root)
                for i, (leaf, way) in enumerate(zip(sorted(parts[name]), ways))]
        assert sorted(got[name]) == want

    some = manifest.leaves.where("rank = 0")
    assert inclusion_proofs(manifest, some).where(folded_root(F.col("row.leaf"), F.col("proof")) == root).count() == len(sizes)
    wrong = inclusion_proofs(manifest, some).where(folded_root(F.sha2(F.lit("other"), 256), F.col("proof")) == root)
    assert wrong.count() == 0


def test_manifest_of_no_rows(spark):
    empty = build_manifest(spark.createDataFrame([], "doc_id long, part string, leaf string"), "part", ["doc_id"])
    assert empty.root is None and inclusion_proofs(empty).count() == 0

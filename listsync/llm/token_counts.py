"""Token counts of whole texts under a byte-level BPE vocabulary.

A byte-level BPE tokenizer first cuts a text into pre-tokens and then merges
the bytes of each pre-token on its own, so equal pre-tokens always give equally
many tokens.  Most pre-tokens of natural text are vocabulary entries that come
out as one token.  ``whole_tokens`` proves offline, entry by entry, which
vocabulary strings do; a text's count is then a lookup per pre-token, and only
pre-tokens outside that set go through the merges.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from listsync.llm.corpus import read_corpus

# The split pattern of byte-level BPE vocabularies, for texts of common characters.
PRETOKEN = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")

# Characters outside the ranges in which the classes of ``re`` are those of the tokenizer (Latin, Cyrillic,
# kana, common ideographs, Hangul, common punctuation).  Texts with others are split by the library.
UNCOMMON = re.compile("[^\x00-\x1b\x20-\x7f\xa0-\xb1\xb4-\xb8\xba\xbb\xbf-\u02c1\u0400-\u0481\u048a-\u052f"
                      "\u2010-\u2027\u20ac\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3]")
SPLIT = pre_tokenizers.ByteLevel(add_prefix_space=False)

# Counts learned while merging are forgotten beyond this many pre-tokens, which bounds a worker's memory.
LEARNED_LIMIT = 500_000

# Pre-tokens handled at a time, which bounds the memory that one very long text takes.
CHUNK = 100_000


def load_tokenizer(tokenizer_json: str) -> tuple[Tokenizer, list[str]]:
    """The tokenizer of a JSON definition and its added tokens, longest first.

    Only plain byte-level BPE splits texts by ``PRETOKEN``; other kinds raise ValueError.
    """
    spec = json.loads(tokenizer_json)
    pre = spec.get("pre_tokenizer") or {}
    added = spec.get("added_tokens") or []
    plain = (spec["model"]["type"] == "BPE" and pre.get("type") == "ByteLevel" and not pre.get("add_prefix_space")
             and pre.get("use_regex", True) and spec.get("normalizer") is None
             and not any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added))
    if not plain:
        raise ValueError("token counts need a byte-level BPE tokenizer without normalizer or prefix space")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, sorted((t["content"] for t in added), key=len, reverse=True)


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the others for characters from U+0100 on.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in own)
    return {b: chr(b) for b in own} | {b: chr(0x100 + i) for i, b in enumerate(others)}


def split_text(text: str) -> list[str]:
    """The pre-tokens of a text without added tokens."""
    if UNCOMMON.search(text):
        return [text[a:b] for _, (a, b) in SPLIT.pre_tokenize_str(text)]
    return PRETOKEN.findall(text)


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """Vocabulary strings that are one pre-token and encode alone as exactly one token.

    Entries that are not whole characters, that the split pattern would cut, or
    whose merges end elsewhere fail the proof and are left to the merges.
    """
    ids = range(tokenizer.get_vocab_size())
    strings = [tokenizer.decode([i], skip_special_tokens=True) for i in ids]
    single = [(i, s) for i, s in zip(ids, strings) if s and "\ufffd" not in s and split_text(s) == [s]]
    encoded = tokenizer.encode_batch([s for _, s in single], add_special_tokens=False)
    return [s for (i, s), e in zip(single, encoded) if e.ids == [i]]


class TokenCounter:
    """Counts tokens of texts: a lookup per pre-token, merges for those not seen yet."""

    def __init__(self, tokenizer_json: str, whole: list[str]):
        self.tokenizer, added = load_tokenizer(tokenizer_json)
        self.added = re.compile("|".join(map(re.escape, added))) if added else None
        self.alphabet = byte_alphabet()
        self.whole = dict.fromkeys(whole, 1)
        self.known = dict(self.whole)

    def _merge(self, pretoken: str) -> int:
        """Tokens of a pre-token that the merges leave."""
        return len(self.tokenizer.model.tokenize(pretoken.encode().decode("latin-1").translate(self.alphabet)))

    def _count_pretokens(self, pretokens: list[str]) -> int:
        counts = list(map(self.known.get, pretokens))
        if None in counts:
            if len(self.known) > len(self.whole) + LEARNED_LIMIT:
                self.known = dict(self.whole)
            for i, n in enumerate(counts):
                if n is None:
                    p = pretokens[i]
                    counts[i] = self.known.get(p) or self.known.setdefault(p, self._merge(p))
        return sum(counts)

    def _count_plain(self, text: str) -> int:
        if len(text) < CHUNK or UNCOMMON.search(text):
            return self._count_pretokens(split_text(text))
        found, total = (m.group() for m in PRETOKEN.finditer(text)), 0
        while chunk := list(islice(found, CHUNK)):
            total += self._count_pretokens(chunk)
        return total

    def count(self, text: str | None) -> int:
        """Tokens of the whole text; each added token written out in it counts as one."""
        if not text:
            return 0
        if self.added is None:
            return self._count_plain(text)
        start, total = 0, 0
        for m in self.added.finditer(text):
            total += 1 + self._count_plain(text[start:m.start()])
            start = m.end()
        return total + self._count_plain(text[start:] if start else text)


def token_count(text: Column, tokenizer_file: str) -> Column:
    """Column with the number of tokens of ``text``; null and empty texts have 0.

    The definition is read and the whole tokens are proved once, where the plan
    is made; both travel with the function, so executors need no tokenizer file.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    whole = whole_tokens(load_tokenizer(definition)[0])

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        counter = TokenCounter(definition, whole)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return count(text)


def document_token_counts(docs: DataFrame, tokenizer_file: str, context: int = 1024) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``context`` tokens).

    Null texts count as empty; repeated rows and rows with a null id each give a row.
    """
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          token_count(F.col("text"), tokenizer_file).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > context)


def default_tokenizer_file() -> str:
    """The vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_token_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents under the vocabulary in the folder named by TOKENIZER_DIR."""
    return document_token_counts(read_corpus(spark, tables_dir, "documents"), default_tokenizer_file())

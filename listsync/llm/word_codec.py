"""Encode texts with a byte-level BPE vocabulary by a table of distinct words, and decode them again.

BPE merges work inside words, so a word has the same ids wherever it stands.
Spark splits all texts into words and counts the distinct ones; each is encoded
once, and a text's ids are those of its words, joined in their order.  The
table is held in memory where texts are encoded.  It takes the most frequent
words up to a fixed number, so its size doesn't grow with the corpus; the few
words beyond it are encoded where they stand.

Decoding joins each id with its piece of the vocabulary, whose size is fixed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from listsync.llm.corpus import read_corpus
from listsync.llm.token_counts import PRETOKEN, SPLIT, UNCOMMON, byte_alphabet, default_tokenizer_file, load_tokenizer
from listsync.session import materialize

# Words held in memory, about 40 MB in each Python worker.  The value affects speed and memory only.
TABLE_WORDS = 200_000

# Characters of a text that are split at a time, which bounds the memory that one very long text takes.
CHUNK = 1_000_000

# Texts encoded at a time, which bounds the memory that their ids take in a Python worker.
ROWS = 500

# The split pattern of byte-level BPE vocabularies; (?U) lets white space be that of Unicode.
WORDS = r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` and ``n``, how often it occurs in the column ``text``, for every distinct word."""
    words = texts.select(F.explode(F.regexp_extract_all("text", F.lit(WORDS), F.lit(0))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def frequent_words(counts: DataFrame, limit: int) -> DataFrame:
    """The most frequent words, ``limit`` at most; words equally frequent are all in or all out."""
    by_count = counts.groupBy("n").agg(F.count(F.lit(1)).alias("words"))
    running = F.sum("words").over(Window.orderBy(F.col("n").desc()))
    least = by_count.withColumn("running", running).where(F.col("running") <= limit).agg(F.min("n")).first()[0]
    return counts.where(F.col("n") >= F.lit(least)).select("word")


class WordEncoder:
    """Encodes texts word by word: ids are looked up in ``table``, or merged for words it lacks."""

    def __init__(self, definition: str, table: dict[str, bytes]):
        self.tokenizer, added = load_tokenizer(definition)
        self.added = {a: self._packed([self.tokenizer.token_to_id(a)]) for a in added}
        self.alphabet = byte_alphabet()
        self.table = table

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return np.array(ids, np.int32).tobytes()

    def word(self, word: str) -> bytes:
        """The ids of one word, as packed 32-bit integers."""
        letters = word.encode().decode("latin-1").translate(self.alphabet)
        return self._packed([t.id for t in self.tokenizer.model.tokenize(letters)])

    def _words(self, text: str) -> Iterator[list[str]]:
        """The words of a text without added tokens, in lists of bounded length."""
        if UNCOMMON.search(text):
            yield [text[a:b] for _, (a, b) in SPLIT.pre_tokenize_str(text)]
        elif len(text) <= CHUNK:
            yield PRETOKEN.findall(text)
        else:
            words = []
            for m in PRETOKEN.finditer(text):
                words.append(m.group())
                if len(words) == CHUNK:
                    yield words
                    words = []
            yield words

    def _plain(self, text: str) -> bytes:
        parts = []
        for words in self._words(text):
            ids = list(map(self.table.get, words))
            if None in ids:
                ids = [self.word(w) if i is None else i for w, i in zip(words, ids)]
            parts.append(b"".join(ids))
        return b"".join(parts)

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of the whole text; each added token written out in it is its own id."""
        pieces = [text or ""]
        for a in self.added:
            if a in pieces[0] or len(pieces) > 1:
                pieces = [p for piece in pieces for p in ([piece] if piece in self.added else _around(piece, a))]
        return np.frombuffer(b"".join(self.added.get(p) or self._plain(p) for p in pieces if p), np.int32)


def _around(text: str, mark: str) -> list[str]:
    """``text`` cut before and after every ``mark``."""
    parts = text.split(mark)
    return [p for part in parts for p in (part, mark)][:-1]


def word_table(texts: DataFrame, definition: str, limit: int = TABLE_WORDS) -> dict[str, bytes]:
    """The ids of the ``limit`` most frequent words of ``texts``, each encoded once."""
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder(definition, {})
        for batch in batches:
            yield pd.DataFrame({"word": batch.word, "ids": [encoder.word(w) for w in batch.word]})

    frequent = frequent_words(materialize(word_counts(texts), "word_counts"), limit)
    table = frequent.mapInPandas(encode, "word string, ids binary").toPandas()
    return dict(zip(table.word, map(bytes, table.ids)))


def encode_documents(docs: DataFrame, tokenizer_file: str, limit: int = TABLE_WORDS) -> DataFrame:
    """``docs`` with the column ``ids`` (array of int): the tokens of the whole ``text``.

    Null and empty texts have no ids; repeated rows are all kept.  A column
    named ids is replaced.  Special tokens are not added; those written out in
    a text are encoded as such.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    table = docs.sparkSession.sparkContext.broadcast(word_table(docs.select("text"), definition, limit))

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = WordEncoder(definition, table.value)
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                ids = [encoder.encode(text.as_py()) for text in batch.slice(start, ROWS)]
                yield pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)], dtype=np.int32), np.concatenate(ids))

    return docs.withColumn("ids", encode("text"))


def vocabulary_pieces(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of each id, in order."""
    byte_of = {c: b for b, c in byte_alphabet().items()}
    tokens = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    return [bytes(map(byte_of.get, t)) if all(c in byte_of for c in t) else t.encode() for t in tokens]


def decode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``docs`` with the column ``decoded``: the text of the array ``ids``, special tokens written out.

    A null array gives null.  Ids outside the vocabulary are left out.  Bytes
    that are no characters, as where an array ends inside one, become U+FFFD.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        pieces = vocabulary_pieces(load_tokenizer(f.read())[0])
    # The vocabulary travels in the plan, in which each id finds its piece by position; no Python worker is needed.
    vocabulary = F.split(F.lit(",".join(p.hex() for p in pieces)), ",")
    joined = F.array_join(F.transform("ids", lambda i: F.get(vocabulary, i)), "")
    return docs.withColumn("decoded", F.make_valid_utf8(F.unhex(joined).cast("string")))


def document_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    file = default_tokenizer_file()
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    coded = decode_documents(encode_documents(docs, file), file)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))

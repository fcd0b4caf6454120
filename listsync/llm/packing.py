"""Packing documents into training sequences of several permitted lengths.

The longest piece still to be placed opens a sequence.  For every permitted
length it is tried how the pieces still to come would fill it, each time by the
piece that fits best; the length that then costs least per token is opened.  So
a longer sequence is chosen where it fills so much better that this outweighs
its cost.  At the end every sequence shrinks to the shortest permitted length
that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listsync.llm.corpus import read_corpus
from listsync.llm.token_counts import default_tokenizer_file, token_count
from listsync.session import materialize

LENGTHS = (1024, 2048, 4096, 8192)  # permitted sequence lengths, in tokens
FIXED_COST = 64.0        # cost of any sequence, in units of length
SQUARE_COST = 1 / 32768  # cost of attention: this times the squared length
SHARD = 4_000_000        # length packed together in one task; more would hardly fill sequences better


def sequence_cost(length: int) -> float:
    return FIXED_COST + length + SQUARE_COST * length ** 2


class PiecesLeft:
    """The sizes still to be placed, with the greatest size up to any bound found in nearly constant time."""

    def __init__(self, sizes: Sequence[int]):
        self.counts = [0] * (max(sizes, default=0) + 1)
        for size in sizes:
            self.counts[size] += 1
        # A size that is used up points to a smaller one; 0 ends the search.
        self.below = [n if count else n - 1 for n, count in enumerate(self.counts)]
        self.below[0] = 0

    def greatest(self, bound: int) -> int:
        """The greatest size left that is no more than ``bound``; 0 if none is."""
        at = min(bound, len(self.below) - 1)
        while self.below[at] != at:
            self.below[at] = self.below[self.below[at]]
            at = self.below[at]
        return at

    def filling(self, length: int) -> list[tuple[int, int]]:
        """(size, number) of the pieces that fill a sequence, the greatest that fits first."""
        found, room = [], length
        size = self.greatest(room)
        while size:
            number = min(self.counts[size], room // size)
            found.append((size, number))
            room -= size * number
            size = self.greatest(min(room, size - 1))
        return found

    def take(self, filling: list[tuple[int, int]]) -> None:
        for size, number in filling:
            self.counts[size] -= number
            if not self.counts[size]:
                self.below[size] = size - 1


def fill_sequences(sizes: Sequence[int], lengths: Sequence[int], joint: bool) -> tuple[float, list[list[tuple[int, int]]]]:
    """Total cost and the (size, number) of pieces in each sequence.

    ``joint``: weigh all lengths for each sequence; else open the shortest that
    holds its first piece.
    """
    left, total, sequences = PiecesLeft(sizes), 0.0, []
    while first := left.greatest(lengths[-1]):
        best = None
        for length in lengths[bisect_left(lengths, first):]:
            filling = left.filling(length)
            used = sum(size * number for size, number in filling)
            cost = sequence_cost(lengths[bisect_left(lengths, used)])
            if best is None or cost / used < best[0]:
                best = cost / used, cost, filling
            if not joint:
                break
        total += best[1]
        sequences.append(best[2])
        left.take(best[2])
    return total, sequences


def pack_pieces(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS) -> tuple[list[int], list[int], list[int]]:
    """For pieces in descending size: the sequence and offset of each, and the length of each sequence.

    No piece may be longer than the greatest of the ``lengths``.  The result
    never costs more than opening the shortest length that fits each time.
    """
    lengths = sorted(lengths)
    _, filled = min((fill_sequences(sizes, lengths, joint) for joint in (True, False)), key=lambda plan: plan[0])
    following = {size: at for at, size in reversed(list(enumerate(sizes)))}
    sequences, offsets, found = [0] * len(sizes), [0] * len(sizes), []
    for number, filling in enumerate(filled):
        used = 0
        for size, pieces in filling:
            for at in range(following[size], following[size] + pieces):
                sequences[at], offsets[at] = number, used
                used += size
            following[size] += pieces
        found.append(lengths[bisect_left(lengths, used)])
    return sequences, offsets, found


def pack_documents(docs: DataFrame, length: Column, lengths: Sequence[int] = LENGTHS, shard: int = SHARD) -> DataFrame:
    """A row per piece of a document: where it lies in the document and in which sequence.

    Columns: doc_id, copy (from 1; rows that agree in doc_id and ``length`` are
    copies and each is packed), piece, start and size (in the document),
    sequence, sequence_length and offset (in the sequence).  Documents longer
    than the greatest permitted length are cut into pieces of that length and a
    rest.  Documents without length give one row of size 0 outside any
    sequence.  Equal input is packed equally.
    """
    most = max(lengths)
    # Kept, as lengths can be costly to find and are read twice.
    counted = materialize(docs.select("doc_id", F.coalesce(length, F.lit(0)).cast("long").alias("length")).groupBy(
        "doc_id", "length").agg(F.count(F.lit(1)).alias("copies")), "document_lengths")
    total = counted.agg(F.sum(F.col("length") * F.col("copies"))).collect()[0][0] or 0
    pieces = (counted.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
                     .withColumn("piece", F.explode(F.sequence(F.lit(0), F.greatest(
                         F.lit(0), F.floor((F.col("length") - 1) / most)))))
                     .select("doc_id", "copy", "piece", (F.col("piece") * most).alias("start"),
                             F.least(F.lit(most), F.col("length") - F.col("piece") * most).alias("size"))
                     .withColumn("shard", F.pmod(F.xxhash64("doc_id", "copy", "piece"), F.lit(-(-total // shard) or 1))))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["size", "doc_id", "copy", "piece"], ascending=[False, True, True, True])
        sequences, offsets, found = pack_pieces(group["size"].tolist(), lengths)
        return group.drop(columns="shard").assign(
            sequence=[(int(group.shard.iloc[0]) << 32) + s for s in sequences],
            sequence_length=[found[s] for s in sequences], offset=offsets)

    schema = ("doc_id long, copy long, piece long, start long, size long, sequence long, sequence_length long, "
              "offset long")
    packed = pieces.where("size > 0").groupBy("shard").applyInPandas(pack, schema)
    empty = pieces.where("size <= 0").select("doc_id", "copy", "piece", "start", F.lit(0).cast("long").alias("size"),
                                             *[F.lit(None).cast("long").alias(c)
                                               for c in ("sequence", "sequence_length", "offset")])
    return packed.unionByName(empty)


def pack_documents_by_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Pack whole documents, their length counted in tokens, as a model's context is."""
    return pack_documents(docs, token_count(F.col("text"), tokenizer_file))


def packed_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents_by_tokens(read_corpus(spark, tables_dir, "documents"), default_tokenizer_file())

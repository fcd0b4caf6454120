"""From raw documents to packed training sequences.

``run(spark, tables_dir)`` applies the stages in order: toxic documents go, one
document of each near-duplicate class stays, sources are mixed to their target
weights (a document may be taken twice), and the result is packed into
sequences.  Each stage is written before the next reads it, so a lost executor
repeats tasks of one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listsync.llm.corpus import read_corpus
from listsync.llm.mixing import mix_documents
from listsync.llm.near_duplicates import near_duplicate_classes
from listsync.llm.packing import pack_documents_by_tokens
from listsync.llm.token_counts import default_tokenizer_file
from listsync.llm.toxicity import learn_toxicity, toxicity_score
from listsync.session import materialize


BATCH_BYTES = "2m"  # of the rows handed to Python at a time; the value affects memory and speed only

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """``stage``, with texts handed to Python by their size instead of ten thousand at a time.

    Executors and their Python workers each hold a batch in several copies.  The
    session keeps the setting, since the stage's result is computed when it is written.
    """
    @wraps(stage)
    def bounded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        return stage(spark, docs, tables_dir)

    return bounded


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that are more likely clean than toxic, by what the labels table marks."""
    machine = learn_toxicity(docs, read_corpus(spark, tables_dir, "labels"))
    return docs.where(toxicity_score(F.col("text"), machine) < 0.5)


@in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each near-duplicate class, also where rows repeat a doc_id or have none.

    That of the least doc_id stays, one without a doc_id only if no other has
    one; equal ids go by a hash of the whole row, so the choice doesn't depend
    on how rows are stored.  Null and empty texts are no duplicates and stay.
    """
    rows = materialize(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("place")), "numbered_documents")
    classes = near_duplicate_classes(rows.select(F.col("place").alias("doc_id"), "row.text"))
    order = F.struct(F.col("row.doc_id").isNull().alias("nameless"), "row.doc_id", F.xxhash64("row").alias("content"), "place")
    first = (rows.select("place", order.alias("order"))
                 .join(classes.select(F.col("doc_id").alias("place"), "component_id"), "place")
                 .groupBy("component_id").agg(F.min("order").alias("order")).select("order.place"))
    return rows.join(first, "place", "left_semi").select("row.*")


@in_small_batches
def mix_to_targets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document as often as the mix of its source takes it."""
    mixed = mix_documents(docs.select(F.struct("*").alias("row"), "doc_id", "source", "text")).where("mix_copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), F.col("mix_copies")))).select("row.*")


@in_small_batches
def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The sequence and offset of every piece of every document."""
    return pack_documents_by_tokens(docs, default_tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_to_targets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``tables_dir``."""
    docs = read_corpus(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs

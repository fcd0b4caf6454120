"""Streaming jobs: marker messages, message de-duplication, hourly rule
counts, the message-result join and reviewer false-hit alerts.

Every query keeps its progress in a checkpoint folder, so a restarted query
resumes where it stopped: file sinks and the epoch-keyed store loads write
each row once.  ``run_available`` processes what has arrived and stops, which
is how a scheduled job or a test drives a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from listsync import config
from listsync.functions.dates import hour_start
from listsync.functions.text import contains_any
from listsync.plans.investigation import message_pairs
from listsync.plans.screening_reports import is_not_match, is_true_hit
from listsync.session import fresh_dir
from listsync.sources.exports import VersionedFolder
from listsync.sources.message_store import MessageStore
from listsync.streaming.sources import stream_table

def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow`` to finish, surfacing its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def marker_messages(messages: DataFrame, store_root: str, checkpoint: str,
                    needles=config.FALSE_HIT_MARKERS) -> StreamingQuery:
    """Flag arriving messages whose body holds a marker phrase, one row per id.

    Each micro-batch is upserted into a message store keyed by id under the
    batch's epoch id, so a replayed epoch changes nothing.
    """
    flagged = messages.where(contains_any("raw_message", needles))
    store = MessageStore(messages.sparkSession, store_root, later_wins=False)
    return (flagged.writeStream.option("checkpointLocation", checkpoint)
                   .foreachBatch(lambda batch, epoch: store.load(batch, f"epoch-{epoch}"))
                   .trigger(availableNow=True).start())


def dedup_messages(messages: DataFrame, store_root: str, checkpoint: str) -> StreamingQuery:
    """De-duplicate the message stream by id into a message store (any lateness)."""
    store = MessageStore(messages.sparkSession, store_root, later_wins=False)
    return (messages.writeStream.option("checkpointLocation", checkpoint)
                    .foreachBatch(lambda batch, epoch: store.load(batch, f"epoch-{epoch}"))
                    .trigger(availableNow=True).start())


def hits_per_rule_hour(results: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Results and true hits per rule and hour; late rows count in their own hour.

    The state is one row per (rule, hour), so it stays small without a
    watermark.  Each epoch replaces the export with the complete counts.
    """
    counts = (results.groupBy("rule_id", hour_start("screened_at").alias("hour"))
                     .agg(F.count(F.lit(1)).alias("results"),
                          F.count(F.when(is_true_hit(), F.lit(1))).alias("true_hits")))
    folder = VersionedFolder(results.sparkSession, output)
    return (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
                  .foreachBatch(lambda batch, epoch: folder.replace(batch))
                  .trigger(availableNow=True).start())


def message_screening_join(messages: DataFrame, results: DataFrame, root: str) -> DataFrame:
    """Pairs of each result with its message when screened within a day of creation.

    Both streams land in stores under ``root`` and every call adds what has
    arrived since, so a pair is found however late either side comes, and of
    an id's differing rows the same one counts as in the message store.
    Results arrive once; messages are kept one per id.
    """
    landed = (results.select("log_id", "transaction_ref", "original_message_id", "screened_at").writeStream
                     .format("parquet").option("path", f"{root}/results")
                     .option("checkpointLocation", f"{root}/_results").outputMode("append").trigger(availableNow=True).start())
    run_available(dedup_messages(messages, f"{root}/messages", f"{root}/_messages"))
    run_available(landed)
    spark = messages.sparkSession
    m = MessageStore(spark, f"{root}/messages", later_wins=False).read().select("id", "client_reference_no", "created_date")
    pairs = message_pairs(m, spark.read.parquet(f"{root}/results"), "inner")
    return (pairs.where(F.col("screened_at").between(F.col("created_date"), F.expr("created_date + INTERVAL 24 HOURS")))
                 .select("id", "log_id", "created_date", "screened_at"))


def false_hit_alerts(results: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Append an alert for each true hit a reviewer closed as not a match."""
    alerts = results.where(is_true_hit() & is_not_match()).select("log_id", "rule_id", "detected_name", "screened_at")
    return (alerts.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
                  .outputMode("append").trigger(availableNow=True).start())


# -- jobs over a table folder ------------------------------------------------

def stream_marker_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "stream_marker_messages")
    run_available(marker_messages(stream_table(spark, tables_dir, "pay_messages"), f"{root}/store", f"{root}/_checkpoint"))
    return MessageStore(spark, f"{root}/store", later_wins=False).read().select("id", "client_reference_no", "created_date", "channel")


def stream_message_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "stream_message_dedup")
    run_available(dedup_messages(stream_table(spark, tables_dir, "pay_messages"), f"{root}/store", f"{root}/_checkpoint"))
    return MessageStore(spark, f"{root}/store", later_wins=False).read()


def stream_hits_per_rule_hour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "stream_hits_per_rule_hour")
    run_available(hits_per_rule_hour(stream_table(spark, tables_dir, "screen_results"), f"{root}/out",
                                     f"{root}/_checkpoint"))
    return VersionedFolder(spark, f"{root}/out").read()


def stream_message_screening_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "stream_message_screening_join")
    return message_screening_join(stream_table(spark, tables_dir, "pay_messages"),
                                  stream_table(spark, tables_dir, "screen_results"), root)


def stream_false_hit_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "stream_false_hit_alerts")
    run_available(false_hit_alerts(stream_table(spark, tables_dir, "screen_results"), f"{root}/out",
                                   f"{root}/_checkpoint"))
    return spark.read.parquet(f"{root}/out")

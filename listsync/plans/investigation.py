"""Screening investigation: payment messages and their screening results.

A message and a result belong together when the result's transaction
reference equals the message's client reference number OR its original
message id equals the message id.  Spark would plan that OR as a nested-loop
join; :func:`listsync.operators.joins.or_join` runs it as two equi-joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listsync import config
from listsync.functions.text import contains_any, normalised
from listsync.operators.filters import filter_since
from listsync.operators.joins import or_anti_join, or_join
from listsync.sources.message_store import message_store_rows
from listsync.sources.tables import Tables

MESSAGE_KEYS = [("client_reference_no", "transaction_ref"), ("id", "original_message_id")]
MESSAGE_COLUMNS = ["id", "client_reference_no", "channel", "created_date", "raw_message"]
RESULT_COLUMNS = ["log_id", "hit_result", "detected_name", "rule_id", "rule_name", "manual_action"]


def message_pairs(messages: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Every message row with every result referring to it by either key."""
    return or_join(messages, results, MESSAGE_KEYS, how)


def recent_screenings(messages: DataFrame, results: DataFrame, since: str = config.RECENT_SINCE,
                      n: int = config.RECENT_LIMIT, needle: str = config.PACS008) -> DataFrame:
    """The newest ``n`` (message, result) pairs of ``needle`` messages created since ``since``.

    Messages without a result appear once with NULL result columns; the hit
    result is not filtered.  Ordered by creation time (newest first), then
    message id and result id (NULL first).
    """
    recent = filter_since(messages.select(*MESSAGE_COLUMNS), "created_date", since) \
        .where(F.col("client_reference_no").contains(needle))
    # Each message gives at least one pair, so the newest n messages (repeated rows included) suffice.
    newest = (recent.select(F.col("created_date").alias("_at"), F.col("id").alias("_id"))
                    .orderBy(F.col("_at").desc(), F.col("_id").asc()).limit(n))
    recent = recent.join(newest, (F.col("created_date") == F.col("_at")) & F.col("id").eqNullSafe(F.col("_id")),
                         "left_semi")
    refs = results.select("transaction_ref", "original_message_id", *RESULT_COLUMNS)
    pairs = message_pairs(recent, refs)
    return (pairs.orderBy(F.col("created_date").desc(), F.col("id").asc(), F.col("log_id").asc_nulls_first())
                 .limit(n).select(*MESSAGE_COLUMNS, *RESULT_COLUMNS))


def search_messages(messages: DataFrame, since: str = config.SEARCH_SINCE,
                    needles=config.FALSE_HIT_MARKERS) -> DataFrame:
    """Messages since ``since`` whose body holds a marker phrase, newest first."""
    hits = filter_since(messages, "created_date", since).where(contains_any("raw_message", needles))
    return hits.select("client_reference_no", "created_date", "raw_message").orderBy(F.col("created_date").desc())


def screening_or_join(messages: DataFrame, results: DataFrame) -> DataFrame:
    """All (message, result) pairs over whole tables; unmatched messages once with NULL log_id."""
    pairs = message_pairs(messages.select("id", "client_reference_no"),
                          results.select("log_id", "transaction_ref", "original_message_id"))
    return pairs.select("id", "client_reference_no", "log_id")


def unscreened_messages(messages: DataFrame, results: DataFrame) -> DataFrame:
    """Message ids with no screening result under either key."""
    latest = (messages.groupBy("id").agg(F.max(F.struct("created_date", "client_reference_no")).alias("_r"))
                      .select("id", "_r.client_reference_no", "_r.created_date"))
    by_ref = messages.join(results.select(F.col("transaction_ref").alias("client_reference_no"))
                           .where(F.col("client_reference_no").isNotNull()), "client_reference_no", "left_semi")
    by_id = results.select(F.col("original_message_id").alias("id")).where(F.col("id").isNotNull())
    return (latest.join(by_id, "id", "left_anti")
                  .join(by_ref.select("id"), "id", "left_anti"))


def orphan_screening_results(messages: DataFrame, results: DataFrame) -> DataFrame:
    """Results that refer to no known message by either key."""
    return or_anti_join(results.select("log_id", "transaction_ref", "original_message_id", "rule_id"),
                        messages.select("client_reference_no", "id"),
                        [("transaction_ref", "client_reference_no"), ("original_message_id", "id")])


def screening_latency_by_rule(messages: DataFrame, results: DataFrame) -> DataFrame:
    """Seconds from message creation to screening per rule, over linked pairs.

    Messages count once per id (as stored in the message store).
    """
    msgs = message_store_rows(messages).select("id", "client_reference_no", "created_date")
    pairs = message_pairs(msgs, results.select("log_id", "transaction_ref", "original_message_id", "rule_id",
                                               "screened_at"), how="inner")
    seconds = F.expr("timestampdiff(MICROSECOND, created_date, screened_at)") / F.lit(1_000_000.0)
    return (pairs.select("rule_id", seconds.alias("s")).groupBy("rule_id")
                 .agg(F.count(F.lit(1)).alias("pairs"), F.avg("s").alias("avg_seconds"),
                      F.max("s").alias("max_seconds")))


def message_reference_reuse(messages: DataFrame) -> DataFrame:
    """Client reference numbers carried by two or more distinct message ids."""
    return (messages.where(F.col("client_reference_no").isNotNull()).groupBy("client_reference_no")
                    .agg(F.count_distinct("id").alias("ids"), F.min("created_date").alias("first_created"),
                         F.max("created_date").alias("last_created"))
                    .where(F.col("ids") >= 2))


def message_volume_by_channel_day(messages: DataFrame) -> DataFrame:
    """Distinct messages and body characters per normalised channel and day."""
    rows = message_store_rows(messages)
    return (rows.groupBy(F.upper(F.trim("channel")).alias("channel"), F.to_date("created_date").alias("day"))
                .agg(F.count(F.lit(1)).alias("messages"), F.sum(F.length("raw_message")).alias("bytes")))


def detected_names_on_lists(results: DataFrame, list_entries: DataFrame) -> DataFrame:
    """Results paired with active list entries carrying the detected name (case-blind)."""
    r = results.select("log_id", normalised("detected_name").alias("_k")).where(F.col("_k").isNotNull())
    entries = (list_entries.where(F.col("d_ind") == "N")
               .select("list_name", "ent_num", "group_id", normalised("spec_name").alias("_k")))
    return r.join(entries, "_k", "inner").select("log_id", "list_name", "ent_num", "group_id")


# -- jobs over a table folder ------------------------------------------------

def recent_screenings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return recent_screenings(t.pay_messages, t.screen_results)


def search_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_messages(Tables(spark, tables_dir).pay_messages)


def screening_or_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return screening_or_join(t.pay_messages, t.screen_results)


def unscreened_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return unscreened_messages(t.pay_messages, t.screen_results)


def orphan_screening_results_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return orphan_screening_results(t.pay_messages, t.screen_results)


def screening_latency_by_rule_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return screening_latency_by_rule(t.pay_messages, t.screen_results)


def message_reference_reuse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return message_reference_reuse(Tables(spark, tables_dir).pay_messages)


def message_volume_by_channel_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return message_volume_by_channel_day(Tables(spark, tables_dir).pay_messages)


def detected_names_on_lists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return detected_names_on_lists(t.screen_results, t.list_entries)

"""Streams resume from their checkpoints: rows arriving in later files are
added, nothing is repeated, and the end state equals the batch answer."""

from datetime import datetime

from pyspark.sql import functions as F

from compare import data_dir
from listsync.session import fresh_dir
from listsync.sources.message_store import MessageStore, message_store_rows
from listsync.sources.tables import Tables
from listsync.streaming.jobs import dedup_messages, false_hit_alerts, hits_per_rule_hour, message_screening_join, run_available
from listsync.streaming.sources import stream_table
from listsync.sources.exports import VersionedFolder


def _split(spark, df):
    """A new folder and the two halves of ``df``, to be written as files arriving one after the other."""
    folder = fresh_dir(spark, "stream_input")
    first = df.where(F.pmod(F.col(df.columns[0]), F.lit(2)) == 0)
    second = df.where(F.pmod(F.col(df.columns[0]), F.lit(2)) == 1)
    return folder, first, second


def test_alerts_resume_without_repeats(spark):
    results = Tables(spark, data_dir("sf0.001")).screen_results
    folder, first, second = _split(spark, results)
    out, ckpt = f"{folder}/alerts", f"{folder}/_checkpoint"
    first.coalesce(1).write.parquet(f"{folder}/screen_results.parquet/part=1")
    run_available(false_hit_alerts(stream_table(spark, folder, "screen_results"), out, ckpt))
    run_available(false_hit_alerts(stream_table(spark, folder, "screen_results"), out, ckpt))
    second.coalesce(1).write.parquet(f"{folder}/screen_results.parquet/part=2")
    run_available(false_hit_alerts(stream_table(spark, folder, "screen_results"), out, ckpt))
    got = sorted(r.log_id for r in spark.read.parquet(out).collect())
    want = sorted(r.log_id for r in results.where((F.lower("hit_result") == "true")
                                                  & (F.lower(F.trim("manual_action")) == "not match")).collect())
    assert got == want


def test_join_keeps_pairs_that_arrive_late(spark):
    """Made-up messages: the second arrives after results 19 days younger; an older row of an id comes last."""
    root = fresh_dir(spark, "late_pairs")
    message = "id long, client_reference_no string, channel string, created_date timestamp_ntz, raw_message string"
    result = ("log_id long, transaction_ref string, original_message_id long, hit_result string, detected_name string, "
              "rule_id long, rule_name string, manual_action string, screened_at timestamp_ntz")
    at = lambda day, hour=0: datetime(2026, 1, day, hour)
    hit = lambda log, ref, when: (log, ref, None, "True", "n", 1, "r", None, when)
    batches = [([(1, "a", "c", at(20), "new")], [hit(1, "a", at(20, 1)), hit(2, "late", at(1, 2))]),
               ([(2, "late", "c", at(1), "x"), (1, "old", "c", at(2), "older")], [hit(3, "old", at(2, 1))])]
    for messages, results in batches:
        spark.createDataFrame(messages, message).coalesce(1).write.mode("append").parquet(f"{root}/pay_messages.parquet")
        spark.createDataFrame(results, result).coalesce(1).write.mode("append").parquet(f"{root}/screen_results.parquet")
        pairs = message_screening_join(stream_table(spark, root, "pay_messages"),
                                       stream_table(spark, root, "screen_results"), f"{root}/joined")
    assert sorted((r.id, r.log_id) for r in pairs.collect()) == [(1, 1), (2, 2)]


def test_dedup_and_hourly_counts_resume(spark):
    t = Tables(spark, data_dir("odd"))
    folder, first, second = _split(spark, t.pay_messages)
    first.coalesce(1).write.parquet(f"{folder}/pay_messages.parquet/part=1")
    store, ckpt = f"{folder}/store", f"{folder}/_checkpoint"
    run_available(dedup_messages(stream_table(spark, folder, "pay_messages"), store, ckpt))
    second.coalesce(1).write.parquet(f"{folder}/pay_messages.parquet/part=2")
    run_available(dedup_messages(stream_table(spark, folder, "pay_messages"), store, ckpt))
    run_available(dedup_messages(stream_table(spark, folder, "pay_messages"), store, ckpt))
    got = sorted(tuple(r) for r in MessageStore(spark, store, later_wins=False).read().collect())
    want = sorted(tuple(r) for r in message_store_rows(t.pay_messages).collect())
    assert got == want

    rfolder, rfirst, rsecond = _split(spark, t.screen_results)
    rfirst.coalesce(1).write.parquet(f"{rfolder}/screen_results.parquet/part=1")
    out, rckpt = f"{rfolder}/hourly", f"{rfolder}/_checkpoint"
    run_available(hits_per_rule_hour(stream_table(spark, rfolder, "screen_results"), out, rckpt))
    rsecond.coalesce(1).write.parquet(f"{rfolder}/screen_results.parquet/part=2")
    run_available(hits_per_rule_hour(stream_table(spark, rfolder, "screen_results"), out, rckpt))
    hourly = {(r.rule_id, r.hour): (r.results, r.true_hits) for r in VersionedFolder(spark, out).read().collect()}
    exact = {(r.rule_id, r.hour): (r.n, r.t) for r in t.screen_results.groupBy(
        "rule_id", F.make_timestamp_ntz(F.year("screened_at"), F.month("screened_at"), F.dayofmonth("screened_at"),
                                         F.hour("screened_at"), F.lit(0), F.lit(0)).alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.lower("hit_result") == "true", 1)).alias("t")).collect()}
    assert hourly == exact

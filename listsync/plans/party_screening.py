"""Screen payment parties by name, beside the screening engine, and over time.

A payment's debtor and creditor are looked up among listed names: equal names
hit, and so do names whose sets of 3-character substrings are alike.  The search
is exact (see ``listsync.operators.similarity``), and every distinct name is
compared once, however many payments, lists or runs hold it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listsync.functions.text import normalised
from listsync.operators.similarity import all_similar_texts
from listsync.plans.investigation import message_pairs
from listsync.plans.list_history import PublishedRun, active, published_runs
from listsync.sources.message_store import message_store_rows
from listsync.sources.tables import Tables

SIMILARITY = 0.8
ROLES = {"debtor": "Dbtr", "creditor": "Cdtr"}


def payment_parties(messages: DataFrame) -> DataFrame:
    """id, created_date, party_role and party_name of each message's debtor and creditor.

    ``messages`` holds a row per message.  A party is the first name written in
    its element, as written, lower-cased and without outer spaces; messages
    without such a name give no row for the role.
    """
    name = lambda tag: normalised(F.regexp_extract("raw_message", f"(?s)<{tag}><Nm>(.*?)</Nm>", 1))
    parties = F.array(*[F.struct(F.lit(role).alias("party_role"), name(tag).alias("party_name")) for role, tag in ROLES.items()])
    return messages.select("id", "created_date", F.inline(parties)).where("party_name <> ''")


def listed_names(entries: DataFrame, *also: str) -> DataFrame:
    """Distinct normalised names of active entries as ``listed_name``, with the columns ``also``."""
    return (entries.where(active()).select(normalised("spec_name").alias("listed_name"), *also)
                   .where("listed_name <> ''").distinct())


def similar_parties(parties: DataFrame, names: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """party_name, listed_name and similarity of all distinct names that hit each other."""
    return all_similar_texts(parties.select(F.col("party_name").alias("key")), names.select(F.col("listed_name").alias("key")),
                             threshold).toDF("party_name", "listed_name", "similarity")


def party_hits_by_rule(messages: DataFrame, results: DataFrame, list_entries: DataFrame) -> DataFrame:
    """Per rule: its messages, those with a name detected by the engine, with a party hit, with both, and equal names.

    Messages count once per rule.  ``same_name`` counts messages and detected
    names where a party hits exactly the name the engine reported.
    """
    stored = message_store_rows(messages)
    parties, names = payment_parties(stored), listed_names(list_entries)
    hits = parties.join(similar_parties(parties, names), "party_name").select("id", "listed_name").distinct()
    seen = message_pairs(stored.select("id", "client_reference_no"),
                         results.select("transaction_ref", "original_message_id", "rule_id", "detected_name"), "inner")
    seen = (seen.groupBy("rule_id", "id", normalised("detected_name").alias("listed_name"))
                .agg(F.count("detected_name").alias("detected")))
    same = F.count(F.when(F.col("hit"), 1)).alias("same_name")
    per_message = (seen.join(hits.withColumn("hit", F.lit(True)), ["id", "listed_name"], "left")
                       .groupBy("rule_id", "id").agg((F.sum("detected") > 0).alias("engine"), same)
                       .join(hits.select("id", F.lit(True).alias("party")).distinct(), "id", "left"))
    number = lambda condition, name: F.count(F.when(condition, 1)).alias(name)
    engine, party = F.col("engine"), F.col("party")
    counts = per_message.groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("messages"), number(engine, "engine_messages"), number(party, "party_messages"),
        number(engine & party, "both_messages"), F.sum("same_name").alias("same_name"))
    return results.select("rule_id").distinct().join(counts, "rule_id", "left").na.fill(0)


def _known(runs: list[PublishedRun]) -> Column:
    """The few published runs as an array of run_id and published_at."""
    known = F.array(*[F.struct(F.lit(r.run_id), F.lit(str(r.published_at)).cast("timestamp_ntz")) for r in runs])
    return known.cast("array<struct<run_id:bigint,published_at:timestamp_ntz>>")


def run_in_force(at: Column, runs: list[PublishedRun]) -> Column:
    """The newest of the runs published by the time ``at``; NULL before the first."""
    return F.array_max(F.filter(_known(runs), lambda r: r["published_at"] <= at))["run_id"]


def missed_list_hits(messages: DataFrame, results: DataFrame, sync_runs: DataFrame, list_versions: DataFrame) -> DataFrame:
    """Payments whose party was listed when they were made, but that the engine never reported as a true hit.

    Each message meets the version in force at its time: that of the newest run
    published by then.  ``screened`` tells whether the engine looked at the
    message at all.
    """
    stored, runs = message_store_rows(messages), published_runs(sync_runs)
    parties = payment_parties(stored).withColumn("run_id", run_in_force(F.col("created_date"), runs)).where("run_id is not null")
    in_force = listed_names(list_versions.where(F.col("run_id").isin([r.run_id for r in runs])), "run_id")
    hits = (parties.join(similar_parties(parties, in_force), "party_name")
                   .join(in_force, ["run_id", "listed_name"], "left_semi")
                   .select("id", "listed_name", "run_id", "created_date").distinct())
    true_hit = F.coalesce(F.lower("hit_result") == "true", F.lit(False))
    screened = (message_pairs(stored.select("id", "client_reference_no"),
                              results.select("transaction_ref", "original_message_id", "hit_result"), "inner")
                .groupBy("id").agg(F.max(true_hit).alias("reported")))
    return (hits.join(screened, "id", "left").where(~F.coalesce("reported", F.lit(False)))
                .select("id", "listed_name", "run_id", "created_date", F.col("reported").isNotNull().alias("screened")))


def lookback_screening(messages: DataFrame, sync_runs: DataFrame, list_versions: DataFrame) -> DataFrame:
    """Earlier payments to or from the parties that the newest published run put on the lists.

    A name is new if no active entry of the run before has it.  Only new names
    are searched, among all payments made before the run, however old.
    """
    runs = published_runs(sync_runs)[-2:]
    version = lambda run: listed_names(list_versions.where(F.col("run_id") == F.lit(run and run.run_id)))
    newest, before = (runs or [None])[-1], runs[0] if len(runs) > 1 else None
    new = version(newest).join(version(before), "listed_name", "left_anti")
    since = F.lit(newest and str(newest.run_ts)).cast("timestamp_ntz")
    parties = payment_parties(message_store_rows(messages)).where(F.col("created_date") < since)
    return parties.join(similar_parties(parties, new), "party_name").select(
        "id", "party_role", "listed_name", "party_name", "similarity", "created_date")


def delisted_name_hits(results: DataFrame, sync_runs: DataFrame, list_versions: DataFrame) -> DataFrame:
    """Screening results on names that had left the lists when they were screened.

    The run in force for a result doesn't list its detected name, but an earlier
    published run does, in any list and group.  ``last_run`` is the newest such
    run, ``delisted_at`` when the run after it was published.
    """
    runs = published_runs(sync_runs)
    names = listed_names(list_versions.where(F.col("run_id").isin([r.run_id for r in runs])), "run_id")
    # One row per name, with at most as many runs as there are.
    names = names.groupBy("listed_name").agg(F.collect_set("run_id").alias("listing"))
    found = (results.withColumns({"detected_name": normalised("detected_name"), "run_id": run_in_force(F.col("screened_at"), runs)})
                    .join(names, F.col("detected_name") == F.col("listed_name"))
                    .where(~F.array_contains("listing", F.col("run_id")))
                    .withColumn("last_run", F.array_max(F.filter("listing", lambda r: r < F.col("run_id")))))
    following = F.array_min(F.filter(_known(runs), lambda r: r["run_id"] > F.col("last_run")))
    return found.where("last_run is not null").select(
        "log_id", "transaction_ref", "original_message_id", "detected_name", "hit_result", "manual_action", "screened_at",
        "run_id", "last_run", following["published_at"].alias("delisted_at"))


# -- jobs over a table folder ------------------------------------------------

def screening_party_hits_by_rule_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return party_hits_by_rule(t.pay_messages, t.screen_results, t.list_entries)


def missed_list_hits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return missed_list_hits(t.pay_messages, t.screen_results, t.sync_runs, t.list_versions)


def lookback_screening_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return lookback_screening(t.pay_messages, t.sync_runs, t.list_versions)


def delisted_name_hits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return delisted_name_hits(t.screen_results, t.sync_runs, t.list_versions)

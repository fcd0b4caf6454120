"""Audit the maintained lists over time: what published runs changed, whether
their logs tell it, when each party was listed, and what the vendor delivered.

A run's version of the lists is everything it wrote.  Versions are compared by
counting rows, so repeated rows and NULLs need no key: a row content that two
versions hold equally often is unchanged.  Every comparison is one aggregate
over the versions it needs, whose partitions are pruned by run.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listsync.functions.text import trim_key
from listsync.sources.tables import Tables

# What identifies a list entry in the versions and logs, as stored.
ENTRY = ["list_name", "ent_num", "group_id", "spec_name", "remark"]


@dataclass(frozen=True)
class PublishedRun:
    run_id: int
    run_ts: datetime
    published_at: datetime


def published_runs(sync_runs: DataFrame) -> list[PublishedRun]:
    """The published runs, oldest first: a few values per run, whatever the size of the lists."""
    rows = sync_runs.where(F.col("published_at").isNotNull()).select("run_id", "run_ts", "published_at").collect()
    return [PublishedRun(*r) for r in sorted(rows)]


def newest_two(sync_runs: DataFrame) -> tuple[int | None, int | None]:
    """Ids of the newest published run and the one before it (None where there is none)."""
    ids = [None, None, *(r.run_id for r in published_runs(sync_runs))]
    return ids[-1], ids[-2]


def active(d_ind: Column | str = "d_ind") -> Column:
    return F.coalesce((F.col(d_ind) if isinstance(d_ind, str) else d_ind) == "N", F.lit(False))


def version_copies(list_versions: DataFrame, newer: int | None, older: int | None) -> DataFrame:
    """Every distinct row content of two versions, with copies_before (in ``older``) and copies_after."""
    copies = lambda run: F.count(F.when(F.col("run_id") == F.lit(run), 1))
    rows = list_versions.where(F.col("run_id").isin([r for r in (newer, older) if r is not None]))
    return (rows.groupBy([c for c in list_versions.columns if c != "run_id"])
                .agg(copies(older).alias("copies_before"), copies(newer).alias("copies_after")))


def list_version_diff(list_versions: DataFrame, newer: int | None, older: int | None) -> DataFrame:
    """Row contents that two versions hold in different numbers.

    A changed entry gives its old and its new row, a new or vanished one a
    single row.  NULL equals NULL; case and trailing spaces count.
    """
    return version_copies(list_versions, newer, older).where("copies_before <> copies_after")


def log_replay_check(list_versions: DataFrame, list_logs: DataFrame, newer: int | None, older: int | None) -> DataFrame:
    """Entries whose state after a run doesn't follow from the state before it and the run's log.

    The log holds the old row of a changed entry, so what it can rebuild is how
    many rows an entry has and how many of them are active.  ``changed_rows``
    counts the rows the run really wrote anew, to compare with the log's rows.
    A complete log gives no rows.
    """
    before, after = F.col("copies_before"), F.col("copies_after")
    versions = version_copies(list_versions, newer, older).select(
        *ENTRY, F.when(active(), before).otherwise(0).alias("replayed_active"),
        F.when(active(), after).otherwise(0).alias("current_active"), before.alias("replayed_rows"),
        after.alias("current_rows"), F.greatest(after - before, F.lit(0)).alias("changed_rows"), F.lit(0).alias("logged_rows"))
    code, was = F.col("action_cd"), F.col("d_ind")
    activated = (code == "01") | ((code == "02") & ~active())
    logged = list_logs.where(F.col("run_id") == F.lit(newer)).select(
        *ENTRY, F.when(activated, 1).when(code == "03", -1).otherwise(0).alias("replayed_active"), F.lit(0).alias("current_active"),
        F.when((code == "01") & ~was.eqNullSafe("Y"), 1).otherwise(0).alias("replayed_rows"), F.lit(0).alias("current_rows"),
        F.lit(0).alias("changed_rows"), F.lit(1).alias("logged_rows"))
    sums = [c for c in versions.columns if c not in ENTRY]
    return (versions.unionByName(logged).groupBy(ENTRY).agg(*[F.sum(c).cast("long").alias(c) for c in sums])
                    .where("replayed_active <> current_active or replayed_rows <> current_rows or changed_rows <> logged_rows"))


def listing_history(sync_runs: DataFrame, list_versions: DataFrame) -> DataFrame:
    """The periods in which each entry was active, as unbroken stretches of published runs.

    ``until_run`` and ``listed_until`` are those of the run that ended the
    stretch, NULL while the entry is listed.  Entries are (list, group, name
    without trailing spaces, remark); rows lacking one of these are left out.
    """
    order = Window.orderBy("run_id")  # over the few runs, not over the lists
    runs = (sync_runs.where(F.col("published_at").isNotNull())
                     .select("run_id", "run_ts", F.row_number().over(order).alias("n"), F.lead("run_id").over(order).alias("next_run"),
                             F.lead("run_ts").over(order).alias("next_ts")))
    entry = ["list_name", "group_id", "name", "remark"]
    listed = (list_versions.where(active()).select("run_id", "list_name", "group_id", trim_key("spec_name").alias("name"), "remark")
                           .dropna(subset=entry).join(runs, "run_id"))
    # Within a stretch, run numbers and ranks rise together.
    stretch = F.col("n") - F.dense_rank().over(Window.partitionBy(entry).orderBy("n"))
    return (listed.withColumn("stretch", stretch).groupBy(*entry, "stretch")
                  .agg(F.min("run_id").alias("from_run"), F.min_by("run_ts", "n").alias("listed_from"),
                       F.max_by("next_run", "n").alias("until_run"), F.max_by("next_ts", "n").alias("listed_until"))
                  .drop("stretch"))


def feed_snapshot_delta(feed_snapshots: DataFrame) -> DataFrame:
    """What the vendor added, changed and dropped from each full delivery to the next.

    An item is an entity's name without trailing spaces, its date the latest of
    its rows in that delivery.  All deliveries are compared in one pass: an item
    is looked at next to itself in the deliveries before and after.
    """
    by_date = Window.orderBy("snapshot_date")  # over the few deliveries, not over their rows
    dates = (feed_snapshots.select("snapshot_date").distinct()
                           .select("snapshot_date", F.row_number().over(by_date).alias("n"),
                                   F.lead("snapshot_date").over(by_date).alias("next_date")))
    items = (feed_snapshots.where(F.col("name").isNotNull())
                           .groupBy("snapshot_date", "entity_id", trim_key("name").alias("name"))
                           .agg(F.max("updated_date").alias("date")).join(dates, "snapshot_date"))
    item = Window.partitionBy("entity_id", "name").orderBy("n")
    was_there = F.coalesce(F.lag("n").over(item) == F.col("n") - 1, F.lit(False))
    stays = F.coalesce(F.lead("n").over(item) == F.col("n") + 1, F.lit(False))
    seen = items.select("*", was_there.alias("was_there"), stays.alias("stays"), F.lag("date").over(item).alias("last_date"))
    none = F.lit(None).cast("string")
    change = lambda at, kind, old, new: F.struct(F.col(at).alias("snapshot_date"), F.lit(kind).alias("change"),
                                                 old.alias("old_date"), new.alias("new_date"))
    date, last = F.col("date"), F.col("last_date")
    changes = F.array(F.when(~F.col("was_there") & (F.col("n") > 1), change("snapshot_date", "added", none, date)),
                      F.when(F.col("was_there") & ~date.eqNullSafe(last), change("snapshot_date", "changed", last, date)),
                      F.when(~F.col("stays") & F.col("next_date").isNotNull(), change("next_date", "dropped", date, none)))
    return (seen.select("entity_id", "name", F.explode(F.array_compact(changes)).alias("c"))
                .select("c.snapshot_date", "entity_id", "name", "c.change", "c.old_date", "c.new_date"))


# -- jobs over a table folder ------------------------------------------------

def list_version_diff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in which the newest two published versions of the lists differ."""
    t = Tables(spark, tables_dir)
    return list_version_diff(t.list_versions, *newest_two(t.sync_runs))


def log_replay_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries for which the newest published run's log is incomplete or wrong."""
    t = Tables(spark, tables_dir)
    return log_replay_check(t.list_versions, t.list_logs, *newest_two(t.sync_runs))


def listing_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each entry was listed, over all published runs."""
    t = Tables(spark, tables_dir)
    return listing_history(t.sync_runs, t.list_versions)


def feed_snapshot_delta_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes between all successive full deliveries of the feed."""
    return feed_snapshot_delta(Tables(spark, tables_dir).feed_snapshots)

"""A whole sync run: both lists and both logs, written and published together.

``run_sync`` reads the feed and the current lists once, reconciles the main
list (one group) and the ownership list (group 27), and writes the four
tables as a new attempt of the run in a :class:`ListStore`.  The run is
published only after all four writes, so a reader never sees half a run.
``restart_sync`` finishes a run that stopped part-way: it finds the run id
that has output but no publication and runs it again as a new attempt; the
partial attempt stays invisible.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listsync import config
from listsync.operators.merge import MalformedFeedError, held_entries
from listsync.plans.list_history import newest_two
from listsync.plans.main_flow import MAIN_COLUMNS, main_snapshot, sync_main
from listsync.plans.ownership_flow import OWNERSHIP_COLUMNS, ownership_snapshot, sync_ownership
from listsync.plans.snapshot import RunClock
from listsync.session import fresh_dir
from listsync.sources.store import ListStore
from listsync.sources.tables import LIST_ENTRIES, LIST_VERSIONS, Tables

LISTS = ("main", "ownership")


def _schema_of(columns) -> T.StructType:
    kinds = {f.name: f.dataType for f in LIST_ENTRIES.fields}
    return T.StructType([T.StructField(c, kinds[c]) for c in columns])


def run_identity(clock: RunClock, lists=LISTS, group: int | None = config.MAIN_GROUP) -> str:
    """Run id: the clock with what is synced, so other lists or groups at the same time are runs of their own."""
    synced = [f"main{'-all' if group is None else group}" if name == "main" else name for name in lists]
    return "-".join([clock.run_id, *synced])


def continue_published(tables: Tables, store: ListStore) -> Tables:
    """``tables`` with each list as its newest published run left it; lists never published stay as they are."""
    entries = tables.list_entries
    for name in LISTS:
        if run_id := store.newest_run(f"{name}_list"):
            newest = published_list(store, name, run_id).withColumn("list_name", F.lit(name))
            entries = entries.where(F.col("list_name") != name).unionByName(newest, allowMissingColumns=True)
    return tables.with_table("list_entries", entries)


def run_sync(tables: Tables, store: ListStore, clock: RunClock = RunClock(), group: int | None = config.MAIN_GROUP,
             lists=LISTS, allow_empty: bool = False, on_conflict: str = "fail", on_malformed: str = "fail",
             after_write: Callable[[str], None] | None = None) -> str:
    """Run one sync and publish it; returns the run id.

    ``group`` None syncs every group of the main list in the same run.

    A run id (see ``run_identity``) that is already published is not run again,
    so repeating a finished run changes nothing.  ``continue_published`` gives
    the tables to start from the lists of earlier runs.  Quarantined and rejected snapshot rows are
    written with the run.  ``on_conflict`` is passed to the
    ownership sync; with ``"reduce"`` the conflicts found are written as the
    run's ``ownership_conflicts`` table.

    Feed rows that do not fit the lists (no name, no date, too wide) are never
    synced.  ``on_malformed`` says what becomes of them: "fail" stops the run
    with :class:`MalformedFeedError`, "hold" leaves their list entries
    unchanged and writes them with the reason as the run's ``main_held`` and ``ownership_held`` tables, "delete" treats those entries as gone from the feed.  ``after_write`` is called with each
    table name once that table is written (for progress reporting).
    """
    if on_malformed not in ("fail", "hold", "delete"):
        raise ValueError("on_malformed must be 'fail', 'hold' or 'delete'")
    run_id = run_identity(clock, lists, group)
    if store.published_attempt(run_id) is not None:
        return run_id
    results, snapshots = {}, {}
    if "main" in lists:
        snapshots["main"] = main_snapshot(tables, staged=True)
    if "ownership" in lists:
        snapshots["ownership"] = ownership_snapshot(tables, staged=True)
    if on_malformed == "fail":
        for name, snapshot in snapshots.items():
            if not snapshot.set_aside.isEmpty():
                raise MalformedFeedError(f"the feed holds rows that do not fit the {name} list")
    held = {name: s.set_aside if on_malformed == "hold" else None for name, s in snapshots.items()}
    if "main" in lists:
        results["main"] = sync_main(snapshots["main"].rows, tables.list_entries, group, clock, allow_empty,
                                    held["main"])
    if "ownership" in lists:
        results["ownership"] = sync_ownership(snapshots["ownership"].rows, tables.list_entries, clock,
                                              on_conflict=on_conflict, held=held["ownership"])
    attempt = store.new_attempt()
    for name, snapshot in snapshots.items():
        # Rows set aside by the staging checks are kept with the run for review.
        store.write(snapshot.quarantine, f"{name}_quarantine", run_id, attempt)
        if after_write:
            after_write(f"{name}_quarantine")
        if snapshot.rejected is not None:
            store.write(snapshot.rejected, f"{name}_rejected", run_id, attempt)
    for name, result in results.items():
        store.write(result.state, f"{name}_list", run_id, attempt, partition_by=["group_id"])
        if after_write:
            after_write(f"{name}_list")
        store.write(result.log, f"{name}_log", run_id, attempt)
        if after_write:
            after_write(f"{name}_log")
        if held[name] is not None:
            store.write(held_entries(result.diff), f"{name}_held", run_id, attempt)
        if result.conflicts is not None and on_conflict == "reduce":
            store.write(result.conflicts, f"{name}_conflicts", run_id, attempt)
    store.publish(run_id, attempt)
    return run_id


def restart_sync(tables: Tables, store: ListStore, clock: RunClock = RunClock(), group: int | None = config.MAIN_GROUP,
                 lists=LISTS, allow_empty: bool = False, on_conflict: str = "fail",
                 on_malformed: str = "fail") -> str | None:
    """Finish the stopped run of ``clock`` if the store holds one; returns its run id.

    Returns None when that run has no unfinished output (nothing to restart).
    """
    unfinished = set()
    for name in lists:
        for table in (f"{name}_quarantine", f"{name}_rejected", f"{name}_list", f"{name}_log"):
            unfinished.update(store.unfinished_runs(table))
    if run_identity(clock, lists, group) not in unfinished:
        return None
    return run_sync(tables, store, clock, group, lists, allow_empty, on_conflict, on_malformed)


def published_list(store: ListStore, name: str, run_id: str) -> DataFrame:
    columns = MAIN_COLUMNS if name == "main" else OWNERSHIP_COLUMNS
    return store.read_run(f"{name}_list", run_id, _schema_of(columns)).select(*columns)


def published_log(store: ListStore, name: str, run_id: str | None = None) -> DataFrame:
    logs = store.read_log(f"{name}_log")
    if run_id is not None:
        logs = logs.where(F.col("run_id") == run_id)
    return logs


def action_counts(store: ListStore, lists=LISTS) -> DataFrame:
    """Rows per (list_name, action_cd) over the published logs."""
    parts = [published_log(store, name).select(F.lit(name).alias("list_name"), "action_cd") for name in lists]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("list_name", "action_cd").agg(F.count(F.lit(1)).alias("rows"))


# -- jobs over a table folder ------------------------------------------------
#
# The feed holds active ownership entries with repeated keys and different
# dates, which the strict merge refuses.  The reports reconcile such keys once
# (``on_conflict="reduce"``) and keep the conflicts in the run's output.
# Malformed rows count as gone from the feed (``on_malformed="delete"``).

def _run(spark: SparkSession, tables_dir: str, purpose: str, lists) -> tuple[ListStore, str]:
    store = ListStore(spark, fresh_dir(spark, purpose))
    return store, run_sync(Tables(spark, tables_dir), store, lists=lists, on_conflict="reduce",
                           on_malformed="delete")


def sync_main_list_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main list after one published sync of group 1."""
    store, run_id = _run(spark, tables_dir, "sync_main_list", ("main",))
    return published_list(store, "main", run_id)


def main_change_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main log rows of one published sync of group 1."""
    store, run_id = _run(spark, tables_dir, "main_change_log", ("main",))
    return published_log(store, "main", run_id).drop("run_id", "attempt")


def sync_ownership_list_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ownership list after one published sync of group 27."""
    store, run_id = _run(spark, tables_dir, "sync_ownership_list", ("ownership",))
    return published_list(store, "ownership", run_id)


def ownership_change_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ownership log rows of one published sync of group 27."""
    store, run_id = _run(spark, tables_dir, "ownership_change_log", ("ownership",))
    return published_log(store, "ownership", run_id).drop("run_id", "attempt")


def main_sync_all_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main list after one published sync of all its groups."""
    store = ListStore(spark, fresh_dir(spark, "main_sync_all_groups"))
    run_id = run_sync(Tables(spark, tables_dir), store, group=None, lists=("main",), on_malformed="delete")
    return published_list(store, "main", run_id)


def published_version(tables: Tables) -> Tables:
    """``tables`` with the lists as the newest published run in ``sync_runs`` wrote them."""
    newest, _ = newest_two(tables.sync_runs)
    version = tables.list_versions.where(F.col("run_id") == F.lit(newest)).drop("run_id")
    return tables.with_table("list_entries", version)


def continue_published_lists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both lists after a sync that starts from the newest published version and holds malformed parties."""
    store = ListStore(spark, fresh_dir(spark, "continue_published_lists"))
    run_id = run_sync(published_version(Tables(spark, tables_dir)), store, on_conflict="reduce", on_malformed="hold")
    columns = [c for c in LIST_VERSIONS.fieldNames() if c != "run_id"]
    both = [published_list(store, name, run_id).withColumn("list_name", F.lit(name)) for name in LISTS]
    return both[0].unionByName(both[1], allowMissingColumns=True).select(*columns)


def sync_all_lists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both syncs in one published run; rows per list and action code."""
    store, _ = _run(spark, tables_dir, "sync_all_lists", LISTS)
    return action_counts(store)

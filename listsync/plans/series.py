"""Replay the main sync over a dated series of feed snapshots.

Each snapshot date is one sync run: the feed names as of that date are
selected and enriched, reconciled with the list as the previous run left it,
and the run is published in the store before the next one starts.  The list
state is carried from run to run through the published store, so every run
starts from a written table, not from a growing lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listsync import config
from listsync.plans.main_flow import main_snapshot, sync_main
from listsync.plans.snapshot import RunClock
from listsync.plans.sync_run import published_list, published_log, run_identity
from listsync.sources.store import ListStore
from listsync.sources.tables import Tables


def replay_main_series(tables: Tables, name_series: DataFrame, store: ListStore, group: int = config.MAIN_GROUP,
                       zone: str = config.DEFAULT_ZONE, allow_empty: bool = False) -> DataFrame:
    """Run the main sync once per ``snapshot_date`` of ``name_series`` in date order.

    ``name_series`` holds feed name rows with a ``snapshot_date`` (``yyyy-MM-dd``)
    column; the other feed tables and the starting list come from ``tables``.
    Returns rows per (snapshot_date, action_cd) of the published logs.
    """
    dates = sorted(r[0] for r in name_series.select("snapshot_date").distinct().collect())
    current = tables.list_entries
    for day in dates:
        clock = RunClock(f"{day} 00:00:00", zone)
        run_id = run_identity(clock, ("main",), group)
        if store.published_attempt(run_id) is None:
            names = name_series.where(F.col("snapshot_date") == day).drop("snapshot_date")
            result = sync_main(main_snapshot(tables.with_table("feed_names", names)).rows, current, group, clock,
                               allow_empty)
            attempt = store.new_attempt()
            store.write(result.state, "main_list", run_id, attempt, partition_by=["group_id"])
            store.write(result.log, "main_log", run_id, attempt)
            store.publish(run_id, attempt)
        current = (published_list(store, "main", run_id)
                   .withColumn("list_name", F.lit("main")).withColumn("iss_by", F.lit(None).cast("string")))
    run_dates = {run_identity(RunClock(f"{d} 00:00:00", zone), ("main",), group): d for d in dates}
    logs = published_log(store, "main").where(F.col("run_id").isin(list(run_dates)))
    label = F.create_map(*[F.lit(x) for pair in run_dates.items() for x in pair])
    return (logs.select(label[F.col("run_id")].alias("snapshot_date"), "action_cd")
                .groupBy("snapshot_date", "action_cd").agg(F.count(F.lit(1)).alias("rows")))

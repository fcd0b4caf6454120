"""Runs of a sync: each list and group is a run of its own, and the next run starts from what was published."""

import pytest
from compare import data_dir
from listsync.operators.merge import MalformedFeedError
from listsync.plans.main_flow import main_snapshot
from listsync.plans.snapshot import RunClock
from listsync.plans.sync_run import continue_published, published_list, published_log, published_version, run_identity, run_sync
from listsync.session import fresh_dir
from listsync.sources.store import ListStore
from listsync.sources.tables import LIST_ENTRIES, Tables

from builders import list_row


def test_groups_at_one_time_and_a_second_run(spark):
    tables, store = Tables(spark, data_dir("sf0.001")), ListStore(spark, fresh_dir(spark, "test_sync_runs"))
    first = run_sync(tables, store, group=1, lists=("main",), on_malformed="delete")
    other = run_sync(tables, store, group=99, lists=("main",), on_malformed="delete")
    assert first != other and published_log(store, "main", other).count() > 0

    store = ListStore(spark, fresh_dir(spark, "test_sync_runs"))
    run_sync(tables, store, group=1, lists=("main",), on_malformed="delete")
    again = run_sync(continue_published(tables, store), store, RunClock("2026-07-02 00:00:00"), group=1, lists=("main",), on_malformed="delete")
    assert published_log(store, "main", again).count() == 0


def test_malformed_feed_rows_stop_hold_or_delete(spark):
    """Entries made up for a candidate with a wide address and one without a date."""
    tables = Tables(spark, data_dir("sf0.01"))
    snapshot = main_snapshot(tables)
    wide, dateless = snapshot.rejected.first(), snapshot.quarantine.where("reason = 'no_date'").first()
    entries = spark.createDataFrame([list_row(i, 1, r.name, str(r.entity_id), "20200101", "N")
                                     for i, r in enumerate((wide, dateless), 1)]
                                    + [list_row(3, 1, "Gone From The Feed", "-5", "20200101", "N")], LIST_ENTRIES)
    tables = tables.with_table("list_entries", entries)

    stores = []

    def states(policy):
        stores.append(store := ListStore(spark, fresh_dir(spark, "test_malformed")))
        run_id = run_sync(tables, store, lists=("main",), on_malformed=policy)
        return {r.ent_num: r.d_ind for r in published_list(store, "main", run_id).where("ent_num <= 3").collect()}

    assert states("hold") == {1: "N", 2: "N", 3: "Y"}
    held = stores[-1].read_run("main_held", run_identity(RunClock(), ("main",))).collect()
    assert {(r.ent_num, r.reason) for r in held} == {(1, "wide_address"), (2, "no_date")}
    assert states("delete") == {1: "Y", 2: "Y", 3: "Y"}
    with pytest.raises(MalformedFeedError):
        states("fail")


def test_all_groups_equal_the_groups_one_by_one(spark):
    tables = Tables(spark, data_dir("sf0.001"))
    store = ListStore(spark, fresh_dir(spark, "test_all_groups"))
    run_id = run_sync(tables, store, group=None, lists=("main",), on_malformed="delete")
    every = published_list(store, "main", run_id)
    old = {r[0] for r in tables.list_entries.where("list_name = 'main'").select("ent_num").collect()}
    # New ids differ, as one sequence runs over all groups.
    rows = lambda df, g: sorted(str(r.asDict() | {"ent_num": r.ent_num if r.ent_num in old else 0}) for r in df.where(f"group_id = {g}").collect())
    for group in (1, 5, 99):
        alone = run_sync(tables, store, group=group, lists=("main",), on_malformed="delete")
        assert rows(every, group) == rows(published_list(store, "main", alone), group) != []
    new = [r[0] for r in every.select("ent_num").collect() if r[0] not in old]
    assert sorted(new) == list(range(max(old) + 1, max(old) + 1 + len(new)))
    after = ListStore(spark, fresh_dir(spark, "test_all_groups"))
    run_sync(tables, after, group=None, lists=("main",), on_malformed="delete")
    second = run_sync(continue_published(tables, after), after, RunClock("2026-07-02 00:00:00"), group=None, lists=("main",),
                      on_malformed="delete")
    assert published_log(after, "main", second).count() == 0


def test_the_next_run_continues_the_published_lists_and_changes_nothing(spark):
    tables = published_version(Tables(spark, data_dir("odd")))
    store = ListStore(spark, fresh_dir(spark, "test_continue"))
    policy = dict(on_conflict="reduce", on_malformed="hold")
    run_sync(tables, store, **policy)
    second = run_sync(continue_published(tables, store), store, RunClock("2026-07-02 00:00:00"), **policy)
    assert [published_log(store, name, second).count() for name in ("main", "ownership")] == [0, 0]

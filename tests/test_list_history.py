"""Audits of list versions, logs and deliveries, and screening over time, on rows made up for these tests."""

from datetime import datetime

from builders import list_row
from compare import data_dir
from listsync.plans.list_history import (feed_snapshot_delta, list_version_diff, listing_history, log_replay_check,
                                         newest_two)
from listsync.plans.party_screening import delisted_name_hits, lookback_screening, missed_list_hits, party_hits_by_rule
from listsync.sources.tables import (FEED_SNAPSHOTS, LIST_ENTRIES, LIST_LOGS, LIST_VERSIONS, PAY_MESSAGES, SCREEN_RESULTS,
                                     SYNC_RUNS, Tables)


def day(n):
    return datetime(2026, 1, n)


def runs(spark, *published):
    """Runs 1, 2, ... on the days of the same number; those not published were stopped."""
    return spark.createDataFrame([(i, day(i), day(i) if p else None) for i, p in enumerate(published, 1)], SYNC_RUNS)


def versions(spark, rows):
    """List rows (run_id, ent_num, group_id, name, remark, date, d_ind) in full."""
    names = LIST_ENTRIES.fieldNames()
    full = [{**dict(zip(names, list_row(*r[1:]))), "run_id": r[0]} for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in LIST_VERSIONS.fieldNames()) for r in full], LIST_VERSIONS)


def test_copies_and_nulls_count_in_version_diffs(spark):
    rows = versions(spark, [(1, 1, 1, None, None, None, "N"), (2, 1, 1, None, None, None, "N"),
                            (1, 2, None, "Copied", "5", "20260101", "N"), (2, 2, None, "Copied", "5", "20260101", "N"),
                            (2, 2, None, "Copied", "5", "20260101", "N"), (1, 3, 1, "Gone ", "6", None, "Y"),
                            (2, 3, 1, "Gone", "6", None, "Y"), (3, 9, 1, "Stopped", "7", None, "N")])
    assert newest_two(runs(spark, True, True, False)) == (2, 1)
    changes = lambda *v: sorted((r.spec_name, r.copies_before, r.copies_after) for r in list_version_diff(rows, *v).collect())
    assert changes(2, 1) == [("Copied", 1, 2), ("Gone", 0, 1), ("Gone ", 1, 0)]
    assert changes(1, 2) == [(name, after, before) for name, before, after in changes(2, 1)]
    assert newest_two(runs(spark, False)) == (None, None) and changes(None, None) == []
    assert list_version_diff(rows, 1, None).count() == 3


def test_a_complete_log_replays_and_a_lost_row_shows(spark):
    rows = versions(spark, [(1, 1, 1, "Kept", "1", "20260101", "N"), (2, 1, 1, "Kept", "1", "20260101", "N"),
                            (1, 2, 1, "Updated", "2", "20260101", "N"), (2, 2, 1, "Updated", "2", "20260201", "N"),
                            (1, 3, 1, "Deleted", "3", "20260101", "N"), (2, 3, 1, "Deleted", "3", "20260101", "Y"),
                            (1, 4, 1, "Revived", "4", "20260101", "Y"), (2, 4, 1, "Revived", "4", "20260102", "N"),
                            (2, 5, None, "Inserted", None, "20260101", "N")])
    log = [(2, "Updated", "2", 1, "N", "02"), (3, "Deleted", "3", 1, "N", "03"), (4, "Revived", "4", 1, "Y", "01"),
           (5, "Inserted", None, None, "N", "01")]

    def wrong(entries):
        made = [dict(run_id=2, list_name="main", ent_num=e, spec_name=n, remark=r, group_id=g, d_ind=d, action_cd=a)
                for e, n, r, g, d, a in entries]
        logs = spark.createDataFrame([tuple(m.get(c) for c in LIST_LOGS.fieldNames()) for m in made], LIST_LOGS)
        return sorted(r.spec_name for r in log_replay_check(rows, logs, 2, 1).collect())

    assert wrong(log) == []
    assert wrong(log[1:]) == ["Updated"] and wrong(log[:3]) == ["Inserted"]
    assert wrong(log + log[1:2]) == ["Deleted"] and wrong(log + [(1, "Kept", "1", 1, "N", "02")]) == ["Kept"]


def test_stretches_of_a_listing(spark):
    """Listed in runs 1 and 2, again in 5; run 3 was stopped, so run 4 follows run 2."""
    rows = versions(spark, [(1, 1, 1, "Back", "1", None, "N"), (1, 7, 1, "Back ", "1", None, "N"), (2, 1, 1, "Back", "1", None, "N"),
                            (3, 1, 1, "Back", "1", None, "N"), (4, 1, 1, "Back", "1", None, "Y"), (5, 1, 1, "Back", "1", None, "N"),
                            (2, 2, 1, "Steady", "2", None, "N"), (4, 2, 1, "Steady", "2", None, "N"), (1, 3, 1, None, "3", None, "N")])
    found = listing_history(runs(spark, True, True, False, True, True), rows).collect()
    assert sorted((r.name, r.from_run, r.listed_from, r.until_run, r.listed_until) for r in found) == [
        ("Back", 1, day(1), 4, day(4)), ("Back", 5, day(5), None, None), ("Steady", 2, day(2), 5, day(5))]


def test_all_changes_lead_from_the_first_delivery_to_the_last(spark):
    series = Tables(spark, data_dir("odd")).feed_snapshots
    dates = sorted(r[0] for r in series.select("snapshot_date").distinct().collect())
    delivered = lambda at: {(r[0], r[1]): r[2] for r in series.where(f"snapshot_date = '{at}' and name is not null")
                            .groupBy("entity_id", "name").agg({"updated_date": "max"}).collect()}

    def state(at):
        out = {}
        for (entity, name), date in delivered(at).items():
            key = (entity, name.rstrip(" "))
            out[key] = max(filter(None, (out.get(key), date)), default=None)
        return out

    now = state(dates[0])
    for r in sorted(feed_snapshot_delta(series).collect(), key=lambda r: r.snapshot_date):
        key = (r.entity_id, r.name)
        assert (key in now) == (r.change != "added") and now.get(key) == r.old_date
        if r.change == "dropped":
            del now[key]
        else:
            now[key] = r.new_date
    assert now == state(dates[-1])


def test_an_item_that_leaves_and_returns(spark):
    row = lambda at, name, date: (at, 1, name, 0, date, 1, 1)
    series = spark.createDataFrame([row("20260101", "A", "20250101"), row("20260101", "A ", None), row("20260201", "B", None),
                                    row("20260301", "A", "20250101"), row("20260301", "B", "20260301"), row("20260401", None, None)],
                                   FEED_SNAPSHOTS)
    assert sorted((r.snapshot_date, r.name, r.change, r.old_date, r.new_date) for r in feed_snapshot_delta(series).collect()) == [
        ("20260201", "A", "dropped", "20250101", None), ("20260201", "B", "added", None, None),
        ("20260301", "A", "added", None, "20250101"), ("20260301", "B", "changed", None, "20260301"),
        ("20260401", "A", "dropped", "20250101", None), ("20260401", "B", "dropped", "20260301", None)]


def test_payments_meet_the_lists_in_force(spark):
    """Made-up parties: one listed in run 1 only, one from run 2 on, and a name of two characters."""
    listed = versions(spark, [(1, 1, 1, "Early Trading Ltd", "1", None, "N"), (2, 1, 1, "Early Trading Ltd", "1", None, "Y"),
                              (2, 2, 5, " LATE Trading Ltd", "2", None, "N"), (2, 3, 1, "王伟", "3", None, "N")])
    body = lambda debtor, creditor: f"<Dbtr><Nm>{debtor}</Nm></Dbtr><Cdtr><Nm>{creditor}</Nm></Cdtr>"
    messages = spark.createDataFrame([
        (1, "r1", "c", datetime(2026, 1, 1, 12), body("early trading ltd ", "Late Trading Ltd")),
        (2, "r2", "c", datetime(2026, 1, 2), body("Early Trading Ltd", "Late Trading Ltd.")), (2, "r2", "c", day(1), "older copy"),
        (3, "r3", "c", datetime(2026, 1, 3), body("王伟", "Late Trading Ltd")), (4, "r4", "c", datetime(2025, 12, 31), body("王伟", "x"))],
        PAY_MESSAGES)
    result = lambda i, ref, hit, name: (i, ref, None, hit, name, 7, "rule", None, day(5))
    results = spark.createDataFrame([result(1, "r1", "False", "EARLY trading ltd"), result(2, "r3", "TRUE", None),
                                     result(3, "unknown", "True", "x")], SCREEN_RESULTS)
    two = runs(spark, True, True)
    missed = missed_list_hits(messages, results, two, listed).collect()
    assert sorted((r.id, r.listed_name, r.run_id, r.screened) for r in missed) == [
        (1, "early trading ltd", 1, True), (2, "late trading ltd", 2, False)]
    back = lookback_screening(messages, two, listed).collect()
    assert sorted((r.id, r.party_role, r.listed_name) for r in back) == [
        (1, "creditor", "late trading ltd"), (4, "debtor", "王伟")]
    assert [tuple(r) for r in party_hits_by_rule(messages, results, listed.where("run_id = 1")).collect()] == [(7, 2, 1, 1, 1, 1)]
    assert lookback_screening(messages, runs(spark, False), listed).count() == 0
    assert missed_list_hits(messages, results, runs(spark, False), listed).count() == 0


def test_results_on_names_that_left_the_lists(spark):
    """Made-up names: one leaves in run 2, one moves to another group, one is back in run 4; run 3 was stopped."""
    listed = versions(spark, [(1, 1, 1, "Left", "1", None, "N"), (1, 2, 1, "Moved", "2", None, "N"), (2, 2, 5, "moved ", "2", None, "N"),
                              (1, 3, 1, "Back", "3", None, "N"), (4, 3, 1, "Back", "3", None, "N"), (3, 1, 1, "Left", "1", None, "N"),
                              (4, 2, 5, "Moved", "2", None, "N")])
    result = lambda i, name, at: (i, None, None, "True", name, 7, "rule", None, day(at))
    results = spark.createDataFrame([result(1, " LEFT", 1), result(2, "Left", 2), result(3, "left", 9), result(4, "Moved", 9),
                                     result(5, "Back", 3), result(6, "Back", 4), result(7, None, 9), result(8, "Never", 9)], SCREEN_RESULTS)
    found = delisted_name_hits(results, runs(spark, True, True, False, True), listed).collect()
    assert sorted((r.log_id, r.detected_name, r.run_id, r.last_run, r.delisted_at) for r in found) == [
        (2, "left", 2, 1, day(2)), (3, "left", 4, 1, day(2)), (5, "back", 2, 1, day(2))]
    assert delisted_name_hits(results, runs(spark, False), listed).count() == 0

"""The merge decision table and its column rules, on hand-built lists."""

from pyspark.sql import functions as F

from builders import list_frame, list_row, snapshot_frame, snapshot_row
from listsync.plans.main_flow import sync_actions, sync_main
from listsync.plans.snapshot import RunClock


def _actions(result):
    rows = sync_actions(result.changes).collect()
    return {(r.name, r.ent_num): r.action for r in rows}


def test_decision_table(spark):
    target = list_frame(spark, [
        list_row(1, 1, "Reactivated", "10", "20200101", "Y"),
        list_row(2, 1, "Updated", "11", "20200101", "N"),
        list_row(3, 1, "Same", "12", "20200101", "N"),
        list_row(4, 1, "NoDate", "13", None, "N"),
        list_row(5, 1, "Gone", "14", "20200101", "N"),
        list_row(6, 1, "StaysDeleted", "15", "20200101", "Y"),
        list_row(7, 1, None, "16", "20200101", "N"),
        list_row(8, None, "Other", "17", "20200101", "N"),
        list_row(9, 5, "Updated", "11", "20200101", "N"),
        list_row(10, 1, "Older", "18", "20200101", "n"),
        list_row(11, 1, "Acme ", "19", "20200101", "N"),
    ])
    source = snapshot_frame(spark, [
        snapshot_row(10, "Reactivated", "20200101"),
        snapshot_row(11, "Updated", "20210101"),
        snapshot_row(12, "Same", "20200101"),
        snapshot_row(13, "NoDate", "20210101"),
        snapshot_row(18, "Older", "20190101"),
        snapshot_row(19, "Acme", "20200101"),
        snapshot_row(20, "New", "20220101"),
    ])
    result = sync_main(source, target, group=1)
    acts = _actions(result)
    assert acts == {("Reactivated", 1): "reactivate", ("Updated", 2): "update", ("Gone", 5): "soft_delete",
                    (None, 7): "soft_delete", ("Older", 10): "update", ("New", 12): "insert"}
    state = {r.ent_num: r for r in result.state.collect()}
    assert len(state) == 12
    # Other groups, NULL groups included, pass through untouched.
    assert state[8].d_ind == "N" and state[8].updated_date == "20200101"
    assert state[9].updated_date == "20200101"
    # Unchanged rows keep every column; a stored name with a trailing space still matches.
    assert state[3].address == "old address" and state[4].updated_date is None
    assert state[11].spec_name == "Acme " and state[11].d_ind == "N"
    # Updates take the snapshot details and reset delete stamps; keep creation columns.
    up = state[2]
    assert (up.updated_date, up.d_ind, up.address, up.state, up.enter_flag) == ("20210101", "N", "new address", "", "D")
    assert up.cre_user_id == "creator" and up.tax_id == "T" and up.ident_o == "IO"
    # Soft deletes stamp the actor and keep the rest.
    gone = state[5]
    assert (gone.d_ind, gone.del_user_id, gone.approve_del_user_id) == ("Y", "System Admin", "System Admin")
    assert str(gone.del_date) == "2026-07-01 08:00:00" and str(gone.del_date_utc) == "2026-07-01 00:00:00"
    assert gone.address == "old address"
    # Inserts follow the main insert rules, id after the list maximum.
    new = state[12]
    assert (new.group_id, new.remark, new.d_ind, new.state, new.source) == (1, "20", "N", "", None)
    assert str(new.updated_date_utc) == "2026-07-01 08:00:00" and new.del_user_id == "System Admin"


def test_log_images_and_codes(spark):
    target = list_frame(spark, [list_row(1, 1, "A", "10", "20200101", "Y"),
                                list_row(2, 1, "B", "11", "20200101", "N")])
    source = snapshot_frame(spark, [snapshot_row(10, "A", "20200101"), snapshot_row(12, "C", "20200101")])
    result = sync_main(source, target, group=1)
    log = {r.spec_name: r for r in result.log.collect()}
    assert log["A"].action_cd == "01" and log["A"].d_ind == "Y"      # old image of a reactivation
    assert log["B"].action_cd == "03" and log["B"].d_ind == "N"      # old image of a soft delete
    assert log["C"].action_cd == "01" and log["C"].ent_num == 3       # new image of an insert
    assert "creation_date" in result.log.columns and "tax_id" not in result.log.columns


def test_second_run_logs_nothing(spark):
    target = list_frame(spark, [list_row(1, 1, "A", "10", "20200101", "Y"),
                                list_row(2, 1, "B", "11", "20200101", "N"),
                                list_row(3, 1, "C", "12", "20200101", "N")])
    source = snapshot_frame(spark, [snapshot_row(10, "A", "20210101"), snapshot_row(12, "C", "20220101"),
                                    snapshot_row(13, "D", "20200101")])
    first = sync_main(source, target, group=1)
    new_list = first.state.withColumn("list_name", F.lit("main"))
    for c in ("iss_by",):
        new_list = new_list.withColumn(c, F.lit(None).cast("string"))
    second = sync_main(source, new_list, group=1)
    assert second.log.count() == 0
    active = {(r.spec_name, r.remark) for r in second.state.where("d_ind = 'N'").collect()}
    assert active == {("A", "10"), ("C", "12"), ("D", "13")}


def test_empty_snapshot_is_refused(spark):
    import pytest
    from listsync.operators.merge import EmptySnapshotError
    target = list_frame(spark, [list_row(1, 1, "A", "10", "20200101", "N")])
    empty = snapshot_frame(spark, [])
    with pytest.raises(EmptySnapshotError):
        sync_main(empty, target, group=1)
    allowed = sync_main(empty, target, group=1, allow_empty=True)
    assert [r.action for r in sync_actions(allowed.changes).collect()] == ["soft_delete"]


def test_local_time_follows_zone(spark):
    target = list_frame(spark, [list_row(1, 1, "A", "10", "20200101", "N")])
    result = sync_main(snapshot_frame(spark, [snapshot_row(11, "B", "20200101")]), target, group=1,
                       clock=RunClock("2026-01-15 12:00:00", "America/New_York"))
    gone = [r for r in result.state.collect() if r.ent_num == 1][0]
    assert str(gone.del_date) == "2026-01-15 07:00:00" and str(gone.del_date_utc) == "2026-01-15 12:00:00"

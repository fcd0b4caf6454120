"""Ownership numbering, remark matching and merge conflicts on hand-built lists."""

import pytest

from builders import list_frame, list_row
from listsync.operators.merge import MergeConflictError
from listsync.plans.main_flow import sync_actions
from listsync.plans.ownership_flow import allocate_ownership_ids, ownership_merge_conflicts, sync_ownership

OWN_SNAPSHOT = "entity_id long, name string, updated_date string, reference string"


def test_reactivation_draws_a_number_that_is_discarded(spark):
    lists = list_frame(spark, [list_row(10, 27, "Revived", "1", "20200101", "Y", list_name="ownership"),
                               list_row(3, 27, "Other", "9", "20200101", "N", list_name="ownership")])
    snap = spark.createDataFrame([(1, "Revived", "20200101", "r"), (2, "New", "20200101", "r")], OWN_SNAPSHOT)
    ids = {r.name: r.ent_num for r in allocate_ownership_ids(snap, lists).collect()}
    assert ids == {"Revived": 11, "New": 12}
    result = sync_ownership(snap, lists)
    acts = {(r.name, r.ent_num): r.action for r in sync_actions(result.changes).collect()}
    assert acts == {("Revived", 10): "reactivate", ("New", 12): "insert", ("Other", 3): "soft_delete"}
    new = [r for r in result.state.collect() if r.ent_num == 12][0]
    assert (new.group_id, new.source, new.iss_by, new.tax_id, new.ident, new.country) == (
        27, "Sanctions Control Ownership", "", "", None, None)


def test_padded_remark_lends_its_id_but_does_not_match(spark):
    lists = list_frame(spark, [list_row(5, 27, "Acme", "007", "20200101", "N", list_name="ownership")])
    snap = spark.createDataFrame([(7, "Acme", "20200101", None)], OWN_SNAPSHOT)
    result = sync_ownership(snap, lists)
    acts = sorted((r.action, r.ent_num) for r in sync_actions(result.changes).collect())
    assert acts == [("insert", 5), ("soft_delete", 5)]


def test_empty_list_numbers_from_one(spark):
    lists = list_frame(spark, [])
    snap = spark.createDataFrame([(2, "B", "20200101", None), (1, "A", "20200101", None)], OWN_SNAPSHOT)
    ids = sorted((r.entity_id, r.ent_num) for r in allocate_ownership_ids(snap, lists).collect())
    assert ids == [(1, 1), (2, 2)]


def test_duplicate_active_keys(spark):
    changed = list_frame(spark, [list_row(1, 27, "Dup", "4", "20200101", "N", list_name="ownership"),
                                 list_row(2, 27, "Dup", "4", "20210101", "N", list_name="ownership")])
    same = list_frame(spark, [list_row(1, 27, "Dup", "4", "20200101", "N", list_name="ownership"),
                              list_row(2, 27, "Dup", "4", "20200101", "N", list_name="ownership")])
    snap = spark.createDataFrame([(4, "Dup", "20200101", None)], OWN_SNAPSHOT)
    conflicts = ownership_merge_conflicts(snap, changed).collect()
    assert [(r.ent_num, r.copies) for r in conflicts] == [(2, 2)]
    with pytest.raises(MergeConflictError):
        sync_ownership(snap, changed)
    reduced = sync_ownership(snap, changed, on_conflict="reduce")
    assert [(r.ent_num, r.action) for r in sync_actions(reduced.changes).collect()] == [(2, "update")]
    assert ownership_merge_conflicts(snap, same).count() == 0
    kept = sync_ownership(snap, same)
    assert kept.state.count() == 2 and kept.log.count() == 0

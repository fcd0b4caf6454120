"""Reconcile a full snapshot with a maintained list: the change frame.

Plain parquet tables cannot be updated in place, so a sync run is one full
outer join of the list (restricted to the group being synced) with the
snapshot.  Every joined row gets an action, and the new list and the audit
log are two projections of the same change frame:

==========  =========  ============  ==========================  ============
in source   in list    list d_ind    dates                       action
==========  =========  ============  ==========================  ============
yes         no         -             -                           insert
yes         yes        'Y'           any                         reactivate
yes         yes        not 'Y'       both set and different      update
yes         yes        not 'Y'       equal, or either NULL       (unchanged)
no          yes        'N'           -                           soft_delete
no          yes        not 'N'       -                           (unchanged)
==========  =========  ============  ==========================  ============

List rows match snapshot rows on (name with trailing spaces removed, remark
= entity id as decimal text).  A list row with a NULL name or remark matches
nothing.  Duplicate list keys are handled one by one.  Rows are soft-deleted,
never removed, so the snapshot must be complete: a partial snapshot would
soft-delete everything it leaves out.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listsync.functions.text import key_as_text, trim_key
from listsync.operators.ids import assign_consecutive_ids

SOURCE_PREFIX = "s_"
TARGET_PREFIX = "t_"


def src(c: str) -> Column:
    """A snapshot column inside a merge spec."""
    return F.col(SOURCE_PREFIX + c)


def tgt(c: str) -> Column:
    """A list column (its value before the run) inside a merge spec."""
    return F.col(TARGET_PREFIX + c)


class EmptySnapshotError(RuntimeError):
    """The snapshot is empty; syncing it would soft-delete the whole group."""


class MergeConflictError(RuntimeError):
    """Some list rows would be updated by more than one snapshot row."""


class MalformedFeedError(RuntimeError):
    """The feed holds rows that do not fit the lists."""


@dataclass(frozen=True)
class MergeSpec:
    """How one list is reconciled.

    ``columns`` are the list columns in output order.  ``insert`` gives the
    value of every column for an inserted row; ``update`` and ``delete`` give
    the columns an update (or reactivation) and a soft delete assign, all
    other columns keep their value.  Values are Columns over ``src(...)``,
    ``tgt(...)`` and literals.  ``within`` names columns, such as the group, that
    list rows and snapshot rows must share besides name and entity.
    """

    columns: tuple[str, ...]
    insert: dict[str, Column]
    update: dict[str, Column]
    delete: dict[str, Column]
    source_name: str = "name"
    source_entity: str = "entity_id"
    source_date: str = "updated_date"
    new_id_order: tuple[str, ...] = field(default=("entity_id", "name"))
    within: tuple[str, ...] = ()


def action_of(in_target: Column, in_source: Column) -> Column:
    matched = in_target & in_source
    return (F.when(matched & (tgt("d_ind") == "Y"), "reactivate")
             .when(matched & (src("updated_date") != tgt("updated_date")), "update")
             .when(in_target & ~in_source & (tgt("d_ind") == "N"), "soft_delete")
             .when(~in_target & in_source, "insert"))


def diff_snapshot(target: DataFrame, source: DataFrame, spec: MergeSpec | None = None) -> DataFrame:
    """Align list rows with snapshot rows; one row per matched pair and per unmatched row.

    Output columns: every list column prefixed ``t_``, every snapshot column
    prefixed ``s_``, presence markers ``in_target`` / ``in_source`` and the
    ``action`` of the row (NULL when unchanged).
    """
    name = spec.source_name if spec else "name"
    entity = spec.source_entity if spec else "entity_id"
    t = target.select(*[F.col(c).alias(TARGET_PREFIX + c) for c in target.columns],
                      F.lit(True).alias("_t_present"),
                      trim_key("spec_name").alias("_t_name"), F.col("remark").alias("_t_remark"))
    s = source.select(*[F.col(c).alias(SOURCE_PREFIX + c) for c in source.columns],
                      F.lit(True).alias("_s_present"),
                      F.col(name).alias("_s_name"), key_as_text(entity).alias("_s_remark"))
    same = (F.col("_t_name") == F.col("_s_name")) & (F.col("_t_remark") == F.col("_s_remark"))
    for c in spec.within if spec else ():
        same &= tgt(c) == src(c)
    joined = t.join(s, same, "full_outer")
    in_t = F.col("_t_present").isNotNull()
    in_s = F.col("_s_present").isNotNull()
    return (joined.withColumn("in_target", in_t).withColumn("in_source", in_s)
                  .withColumn("action", action_of(F.col("in_target"), F.col("in_source")))
                  .drop("_t_present", "_s_present", "_t_name", "_t_remark", "_s_name", "_s_remark"))


def hold_entries(diff: DataFrame, held: DataFrame) -> DataFrame:
    """``diff`` without the soft deletes of entries whose ``entity_id`` and ``name`` are in ``held``.

    The column ``held`` has the least ``reason`` for each entry that was spared, else NULL.
    """
    keys = (held.groupBy(trim_key("name").alias("_held_name"), key_as_text("entity_id").alias("_held_remark"))
                .agg(F.min("reason").alias("_reason")))
    same = (trim_key(tgt("spec_name")) == F.col("_held_name")) & (tgt("remark") == F.col("_held_remark"))
    spared = F.when(F.col("action") == "soft_delete", F.col("_reason"))
    return (diff.join(keys, same, "left").withColumn("held", spared)
                .withColumn("action", F.when(F.col("held").isNull(), F.col("action")))
                .drop("_held_name", "_held_remark", "_reason"))


def held_entries(diff: DataFrame) -> DataFrame:
    """The list entries that :func:`hold_entries` spared, each with the ``reason``."""
    return diff.where(F.col("held").isNotNull()).select(
        *[tgt(c).alias(c) for c in ("ent_num", "group_id", "spec_name", "remark")], F.col("held").alias("reason"))


def change_frame(diff: DataFrame, spec: MergeSpec) -> DataFrame:
    """``(action, before, after)``: the list row before and after the run.

    ``before`` is NULL for inserts; for unchanged rows ``after`` equals ``before``.
    """
    action = F.col("action")
    after = []
    for c in spec.columns:
        keep = tgt(c)
        value = (F.when(action == "insert", spec.insert.get(c, F.lit(None)))
                  .when(action.isin("update", "reactivate"), spec.update.get(c, keep))
                  .when(action == "soft_delete", spec.delete.get(c, keep))
                  .otherwise(keep))
        after.append(value.alias(c))
    before = F.when(F.col("in_target"), F.struct(*[tgt(c).alias(c) for c in spec.columns]))
    return diff.select("action", before.alias("before"), F.struct(*after).alias("after"))


def number_inserts(diff: DataFrame, base: Column, id_col: str = "s_ent_num",
                   order: tuple[str, ...] = ("entity_id", "name")) -> DataFrame:
    """Give inserted rows consecutive ids after ``base`` in snapshot-key order.

    ``diff`` should be written first (see ``listsync.session.materialize``), as it is read twice.
    """
    is_insert = F.col("action") == "insert"
    # Inserts have no list row, so its many columns needn't be sorted and written with them.
    from_source = [c for c in diff.columns if not c.startswith(TARGET_PREFIX)]
    inserts = assign_consecutive_ids(diff.where(is_insert).select(*from_source), [SOURCE_PREFIX + c for c in order], base, id_col)
    rest = diff.where(~is_insert | F.col("action").isNull()).withColumn(id_col, F.lit(None).cast("long"))
    return rest.unionByName(inserts, allowMissingColumns=True)


def scope(target: DataFrame, group_col: str, group) -> tuple[DataFrame, DataFrame]:
    """Split list rows into the group being synced and the rows that pass through (NULL groups too)."""
    in_group = F.col(group_col) == F.lit(group)
    return target.where(in_group), target.where(~F.coalesce(in_group, F.lit(False)))


def require_snapshot(source: DataFrame, allow_empty: bool) -> None:
    """Refuse an empty snapshot unless explicitly allowed."""
    if not allow_empty and source.isEmpty():
        raise EmptySnapshotError("the snapshot is empty; pass allow_empty=True to soft-delete the whole group")

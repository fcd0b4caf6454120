"""Main list: select candidates by bit tests, enrich them, reconcile one group.

The snapshot is one row per (entity, trimmed name) of primary-strength names,
each carrying its entity's first live address, identity document, birth date
and gender.  The sync reconciles it with one group of the main list and
yields the change frame from which both the new list and the log are built.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listsync import config
from listsync.functions.codes import action_code
from listsync.functions.text import key_as_text, text_as_key, text_length
from listsync.operators.audit import log_rows
from listsync.operators.filters import primary_strength_names
from listsync.operators.merge import (MergeSpec, change_frame, diff_snapshot, hold_entries, number_inserts, require_snapshot,
                                      scope, src)
from listsync.plans.feed_details import entity_details
from listsync.plans.snapshot import RunClock, Snapshot, dateless_rows, tag_name_rows
from listsync.session import materialize
from listsync.sources.settings import run_settings, setting
from listsync.sources.tables import Tables

# Columns of the main list, in output order.
MAIN_COLUMNS = (
    "ent_num", "group_id", "spec_name", "remark", "updated_date", "d_ind", "tax_id", "tax_id_cd", "ident",
    "ident_o", "id_num", "dob", "address", "state", "country", "source", "enter_flag", "cre_user_id",
    "approved_by", "del_user_id", "approve_del_user_id", "cre_date", "approved_date", "del_date",
    "approve_del_date", "cre_date_utc", "approved_date_utc", "del_date_utc", "approve_del_date_utc",
    "updated_date_utc", "gender",
)

# Columns of the main change log: the list without tax ids and source, the
# creation stamps renamed, plus the action code and time.
MAIN_LOG_COLUMNS = (
    "ent_num", "group_id", "spec_name", "remark", "updated_date", "d_ind", "ident", "ident_o", "id_num", "dob",
    "address", "state", "country", "enter_flag", "cre_user_id", "approved_by", "del_user_id",
    "approve_del_user_id", ("creation_date", "cre_date"), "approved_date", "del_date", "approve_del_date",
    ("creation_date_utc", "cre_date_utc"), "approved_date_utc", "del_date_utc", "approve_del_date_utc",
    "updated_date_utc", "gender",
)

SNAPSHOT_COLUMNS = ("entity_id", "name", "updated_date", "address", "city", "country", "ident_type",
                    "ident_number", "dob", "gender")


def main_snapshot(tables: Tables, staged: bool = False) -> Snapshot:
    """Main candidates with details.  No mask setting selects nothing.

    Candidates whose first live address is wider than the 400-character
    staging column are rejected (see :func:`wide_addresses`), not synced.
    With ``staged=True`` the enriched groups are written once to the shared
    folder, and the rows, the rejected rows and the dateless quarantine are
    all read from that table instead of recomputing the enrichment.
    """
    settings = run_settings(tables.sys_params)
    names = primary_strength_names(tables.feed_names, setting(settings, "alt_mask"))
    groups, bad_rows = tag_name_rows(names)
    entities = groups.where(F.col("updated_date").isNotNull()).select("entity_id").distinct()
    details = entity_details(entities, tables, setting(settings, "other_ident_code"))
    enriched = groups.join(details, "entity_id", "left").select(*SNAPSHOT_COLUMNS)
    if staged:
        enriched = materialize(enriched, "main_candidates")
    dated = enriched.where(F.col("updated_date").isNotNull())
    too_wide = F.coalesce(text_length("address") > config.ADDRESS_WIDTH, F.lit(False))
    return Snapshot(rows=dated.where(~too_wide), quarantine=bad_rows.unionByName(dateless_rows(enriched)),
                    rejected=dated.where(too_wide))


def wide_addresses(snapshot: Snapshot) -> DataFrame:
    """Candidates whose address is wider than the staging column, with its length."""
    return snapshot.rejected.select("entity_id", "name", text_length("address").alias("address_length"))


def main_spec(clock: RunClock, group: int | None) -> MergeSpec:
    """Column assignments of the main list for each action.

    With ``group`` None, rows are matched within groups and inserted into that of the snapshot row.

    Inserted rows carry the run's local time in ``updated_date_utc`` and in
    the delete stamps, and the actor in the delete user columns, as the
    procedure this reproduces has always written them.
    """
    local, utc, actor = clock.local, clock.utc, F.lit(config.ACTOR)
    null_s, null_ts = F.lit(None).cast("string"), F.lit(None).cast("timestamp_ntz")
    insert = {
        "ent_num": src("ent_num"), "group_id": src("group_id") if group is None else F.lit(group).cast("long"),
        "spec_name": src("name"), "remark": key_as_text(src("entity_id")), "updated_date": src("updated_date"), "d_ind": F.lit("N"),
        "tax_id": null_s, "tax_id_cd": null_s, "ident": src("ident_type"), "ident_o": null_s,
        "id_num": src("ident_number"), "dob": src("dob"), "address": src("address"),
        "state": F.coalesce(src("city"), F.lit("")), "country": src("country"), "source": null_s,
        "enter_flag": F.lit(config.ENTER_FLAG), "cre_user_id": actor, "approved_by": actor,
        "del_user_id": actor, "approve_del_user_id": actor, "cre_date": local, "approved_date": local,
        "del_date": local, "approve_del_date": local, "cre_date_utc": utc, "approved_date_utc": utc,
        "del_date_utc": null_ts, "approve_del_date_utc": null_ts, "updated_date_utc": local,
        "gender": src("gender"),
    }
    update = {
        "d_ind": F.lit("N"), "updated_date": src("updated_date"), "del_user_id": null_s, "del_date": null_ts,
        "approve_del_user_id": null_s, "approve_del_date": null_ts, "del_date_utc": null_ts,
        "enter_flag": F.lit(config.ENTER_FLAG), "updated_date_utc": utc, "address": src("address"),
        "state": F.coalesce(src("city"), F.lit("")), "country": src("country"), "ident": src("ident_type"),
        "id_num": src("ident_number"), "dob": src("dob"), "gender": src("gender"),
    }
    delete = {
        "d_ind": F.lit("Y"), "del_user_id": actor, "del_date": local, "approve_del_user_id": actor,
        "approve_del_date": local, "del_date_utc": utc,
    }
    return MergeSpec(columns=MAIN_COLUMNS, insert=insert, update=update, delete=delete,
                     new_id_order=(("group_id",) if group is None else ()) + ("entity_id", "name"),
                     within=("group_id",) if group is None else ())


@dataclass(frozen=True)
class SyncResult:
    """Outcome of reconciling one list: the materialised diff and change frame,
    the new list (all groups) and the log rows of this run."""

    diff: DataFrame
    changes: DataFrame
    state: DataFrame
    log: DataFrame
    conflicts: DataFrame | None = None


def main_list(list_entries: DataFrame) -> DataFrame:
    return list_entries.where(F.col("list_name") == "main")


def for_every_group(snapshot_rows: DataFrame, target: DataFrame) -> DataFrame:
    """Each snapshot row once per group of the list; a list has a handful of groups, whatever its size."""
    groups = sorted(r[0] for r in target.select("group_id").distinct().collect() if r[0] is not None)
    return snapshot_rows.withColumn("group_id", F.explode(F.array(*[F.lit(g) for g in groups]).cast("array<bigint>")))


def sync_main(snapshot_rows: DataFrame, list_entries: DataFrame, group: int | None = config.MAIN_GROUP,
              clock: RunClock = RunClock(), allow_empty: bool = False, held: DataFrame | None = None) -> SyncResult:
    """Reconcile the main snapshot with ``group`` of the main list, or with each of its groups if it is None.

    Rows of other groups (NULL groups too) pass through unchanged.  New rows
    are numbered after the greatest id of the whole main list (0 if empty)
    in (entity_id, name) order, all groups in one sequence, by group first.  Entries named in ``held`` (entity_id, name)
    stay as they are though the snapshot lacks them.
    """
    target = main_list(list_entries)
    if group is None:
        in_group, passing = target.where("group_id is not null"), target.where("group_id is null")
        require_snapshot(snapshot_rows, allow_empty)
        source = for_every_group(snapshot_rows.select(*SNAPSHOT_COLUMNS), target)
    else:
        in_group, passing = scope(target, "group_id", group)
        source = snapshot_rows.select(*SNAPSHOT_COLUMNS)
    spec = main_spec(clock, group)
    base = F.coalesce(target.select(F.max("ent_num")).scalar(), F.lit(0))
    # The diff is written once: inserts are numbered from it and every other
    # row passes through; state and log are projections over written tables.
    diff = diff_snapshot(in_group.select(*MAIN_COLUMNS), source, spec)
    diff = materialize(diff if held is None else hold_entries(diff, held), "main_diff")
    if group is not None:
        require_snapshot(diff.where(F.col("in_source")), allow_empty)
    numbered = number_inserts(diff, base, order=spec.new_id_order)
    changes = change_frame(numbered, spec)
    state = changes.select("after.*").unionByName(passing.select(*MAIN_COLUMNS))
    log = log_rows(changes, [(c, c) if isinstance(c, str) else c for c in MAIN_LOG_COLUMNS]
                   + [("action_cd", F.col("action_cd")), ("action_dt", clock.utc)])
    return SyncResult(diff=numbered, changes=changes, state=state, log=log)


def sync_actions(changes: DataFrame) -> DataFrame:
    """Each affected row with its action and log code.

    Entity and name are the snapshot's for inserts, reactivations and
    updates; for soft deletes they come from the stored row (remark read as
    an integer, NULL if it is not one).
    """
    row = F.col("after")
    return (changes.where(F.col("action").isNotNull())
                   .select(text_as_key(row["remark"]).alias("entity_id"),
                           F.when(F.col("action") == "soft_delete", row["spec_name"])
                            .otherwise(F.rtrim(row["spec_name"])).alias("name"),
                           row["ent_num"].alias("ent_num"), "action",
                           action_code(F.col("action")).alias("action_cd")))


def list_diff(diff: DataFrame) -> DataFrame:
    """The aligned rows of a diff with their side: 'both', 'target' or 'source'."""
    side = (F.when(F.col("in_target") & F.col("in_source"), "both")
             .when(F.col("in_target"), "target").otherwise("source"))
    return diff.select(F.col("s_entity_id").alias("entity_id"), F.col("s_name").alias("name"),
                       F.col("t_ent_num").alias("ent_num"), F.col("t_remark").alias("remark"), side.alias("side"))


# -- jobs over a table folder ------------------------------------------------

def bitmask_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed name rows flagged primary-strength under the configured mask (repeats kept)."""
    t = Tables(spark, tables_dir)
    mask = setting(run_settings(t.sys_params), "alt_mask")
    return primary_strength_names(t.feed_names, mask).select("entity_id", "name", "alt_num", "updated_date")


def latest_name_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest date and row count per (entity, trimmed name) over all name rows."""
    from listsync.operators.aggregate import latest_per_key
    return latest_per_key(Tables(spark, tables_dir).feed_names, count_rows=True)


def main_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main snapshot: candidates with their entity details."""
    return main_snapshot(Tables(spark, tables_dir)).rows


def validate_main_details_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main candidates whose first live address exceeds the staging width."""
    return wide_addresses(main_snapshot(Tables(spark, tables_dir)))


def main_list_diff_job(spark: SparkSession, tables_dir: str, group: int = config.MAIN_GROUP) -> DataFrame:
    """Group ``group`` of the main list aligned with the main snapshot."""
    t = Tables(spark, tables_dir)
    in_group, _ = scope(main_list(t.list_entries), "group_id", group)
    return list_diff(diff_snapshot(in_group.select(*MAIN_COLUMNS), main_snapshot(t).rows))


def main_sync_actions_job(spark: SparkSession, tables_dir: str, group: int = config.MAIN_GROUP) -> DataFrame:
    """What one main sync changes: each affected entry with action and log code."""
    t = Tables(spark, tables_dir)
    return sync_actions(sync_main(main_snapshot(t).rows, t.list_entries, group).changes)


def birth_date_quality_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main candidate entities by birth-date outcome (year only, full, invalid)."""
    from listsync.plans.feed_details import entity_birth_date
    t = Tables(spark, tables_dir)
    entities = main_snapshot(t).rows.select("entity_id").distinct()
    kinds = entity_birth_date(t.feed_dates).join(entities, "entity_id", "left_semi")
    return kinds.groupBy("kind").agg(F.count(F.lit(1)).alias("entities"))


def snapshot_detail_completeness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many main snapshot names carry each enrichment detail."""
    rows = main_snapshot(Tables(spark, tables_dir)).rows
    return rows.agg(F.count(F.lit(1)).alias("names"), F.count("address").alias("with_address"),
                    F.count("ident_type").alias("with_ident"), F.count("dob").alias("with_dob"),
                    F.count("gender").alias("with_gender"))

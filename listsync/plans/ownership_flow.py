"""Ownership and control list: select owned or controlled entities, attach
their joined list references, number the rows and reconcile group 27."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listsync import config
from listsync.functions.text import key_as_text, text_as_key, trim_key
from listsync.operators.aggregate import concat_per_key, joined_reference_length
from listsync.operators.audit import log_rows
from listsync.operators.filters import filter_categories, filter_live
from listsync.operators.ids import assign_consecutive_ids
from listsync.operators.merge import (MergeConflictError, MergeSpec, change_frame, diff_snapshot,
                                      hold_entries, require_snapshot, scope, src)
from listsync.plans.main_flow import SyncResult
from listsync.plans.snapshot import RunClock, Snapshot, name_groups
from listsync.session import materialize
from listsync.sources.tables import Tables

OWNERSHIP_COLUMNS = (
    "ent_num", "group_id", "spec_name", "remark", "updated_date", "d_ind", "tax_id", "tax_id_cd", "ident",
    "ident_o", "id_num", "dob", "address", "state", "country", "source", "enter_flag", "cre_user_id",
    "approved_by", "del_user_id", "approve_del_user_id", "cre_date", "approved_date", "del_date",
    "approve_del_date", "cre_date_utc", "approved_date_utc", "del_date_utc", "approve_del_date_utc",
    "updated_date_utc", "iss_by",
)

# The ownership log: the list without the creation stamps and the update
# stamp, plus the acting user and the action code and times.
OWNERSHIP_LOG_COLUMNS = (
    "ent_num", "group_id", "spec_name", "remark", "updated_date", "d_ind", "tax_id", "tax_id_cd", "ident",
    "ident_o", "id_num", "dob", "address", "state", "country", "source", "enter_flag", "cre_user_id",
    "approved_by", "del_user_id", "approve_del_user_id", "approved_date", "del_date", "approve_del_date",
    "approved_date_utc", "del_date_utc", "approve_del_date_utc", "iss_by",
)


def owned_controlled_entities(feed_entities: DataFrame, feed_categories: DataFrame,
                              categories=config.OWNERSHIP_CATEGORIES) -> DataFrame:
    """Entities in a live ownership or control category whose status is set and not 'Inactive'.

    ``categories`` counts the distinct such categories of each entity.
    """
    cats = (filter_categories(filter_live(feed_categories), "category", categories)
            .groupBy("entity_id").agg(F.count_distinct("category").cast("int").alias("categories")))
    active = feed_entities.where(F.col("person_status") != "Inactive").select("entity_id")
    return cats.join(active, "entity_id", "left_semi")


def non_osn_names(feed_names: DataFrame, feed_alt_names: DataFrame) -> DataFrame:
    """Name rows whose alias is not an original-script name (no alias row keeps the name).

    Written as an anti join with the OSN alias keys: the same rows as joining
    the alias metadata and dropping 'OSN' while keeping NULL subtypes, without
    any chance of repeated alias rows multiplying names.
    """
    osn = feed_alt_names.where(F.col("name_sub_type") == config.ORIGINAL_SCRIPT_SUBTYPE).select("entity_id", "alt_num")
    return feed_names.join(osn, ["entity_id", "alt_num"], "left_anti")


def entity_reference_string(feed_refs: DataFrame, notice: str = config.REFERENCE_NOTICE,
                            limit: int = config.REFERENCE_LIMIT) -> DataFrame:
    """Each entity's references joined by ';' in code-point order; the notice when too long.

    Lengths are computed first from per-entity sums, so only entities whose
    joined text stays under ``limit`` have their text built.  Such an entity
    has at most ``limit`` values (each adds at least a separator), so no
    group, however hot, builds an unbounded string.
    """
    lengths = joined_reference_length(feed_refs, "entity_id", "reference")
    every = feed_refs.select("entity_id").distinct()
    short = lengths.where(F.col("joined_length") < limit).select("entity_id")
    texts = (concat_per_key(feed_refs.where(F.col("reference").isNotNull()).join(short, "entity_id", "left_semi"),
                            "entity_id", "reference")
             .select("entity_id", F.col("reference").alias("_text")))
    over = F.coalesce(F.col("joined_length") >= limit, F.lit(False))
    return (every.join(lengths, "entity_id", "left").join(texts, "entity_id", "left")
                 .select("entity_id", F.when(over, F.lit(notice)).otherwise(F.col("_text")).alias("reference"),
                         over.alias("overflow")))


def reference_overflow_entities(feed_refs: DataFrame, limit: int = config.REFERENCE_LIMIT) -> DataFrame:
    """Entities whose joined references reach ``limit`` characters (trailing spaces not counted)."""
    return (joined_reference_length(feed_refs, "entity_id", "reference")
            .where(F.col("joined_length") >= limit)
            .withColumn("joined_length", F.least("joined_length", F.lit(2**31 - 1)).cast("int")))


def ownership_snapshot(tables: Tables, notice: str = config.REFERENCE_NOTICE, staged: bool = False) -> Snapshot:
    """Names of owned or controlled entities without original-script aliases, with references.

    With ``staged=True`` the selected names are written once to the shared
    folder, and the rows and the quarantine are both read from there.
    """
    entities = owned_controlled_entities(tables.feed_entities, tables.feed_categories).select("entity_id")
    names = non_osn_names(tables.feed_names.join(entities, "entity_id", "left_semi"), tables.feed_alt_names)
    if staged:
        names = materialize(names.select("entity_id", "name", "alt_num", "updated_date"), "ownership_names")
    groups, quarantine = name_groups(names)
    refs = entity_reference_string(tables.feed_refs.join(entities, "entity_id", "left_semi"),
                                   notice)
    rows = groups.join(refs.select("entity_id", "reference"), "entity_id", "left")
    return Snapshot(rows=rows.select("entity_id", "name", "updated_date", "reference"), quarantine=quarantine)


def active_ownership_entries(list_entries: DataFrame) -> DataFrame:
    return list_entries.where((F.col("list_name") == "ownership") & (F.col("group_id") == config.OWNERSHIP_GROUP)
                              & (F.col("d_ind") == "N"))


def existing_ownership_ids(snapshot_rows: DataFrame, list_entries: DataFrame) -> DataFrame:
    """Ids of active group-27 entries per snapshot row (remark compared as an integer).

    One row per matching pair; a row with no match gives one row with NULL ``ent_num``.
    """
    active = active_ownership_entries(list_entries).select(
        trim_key("spec_name").alias("_name"), text_as_key("remark").alias("_entity"), "ent_num")
    s = snapshot_rows.select("entity_id", "name")
    joined = s.join(active, (s["name"] == active["_name"]) & (s["entity_id"] == active["_entity"]), "left")
    return joined.select("entity_id", "name", "ent_num")


def allocate_ownership_ids(snapshot_rows: DataFrame, list_entries: DataFrame) -> DataFrame:
    """Every snapshot row with an id: the least id of its active entries, else a new one.

    New ids follow the greatest id of the whole ownership list (any group or
    state; 0 if empty) in (entity_id, name) order.
    """
    found = (active_ownership_entries(list_entries)
             .groupBy(trim_key("spec_name").alias("name"), text_as_key("remark").alias("entity_id"))
             .agg(F.min("ent_num").alias("ent_num")))
    with_ids = snapshot_rows.join(found, ["entity_id", "name"], "left")
    own = list_entries.where(F.col("list_name") == "ownership")
    base = F.coalesce(own.select(F.max("ent_num")).scalar(), F.lit(0))
    with_ids = materialize(with_ids, "ownership_ids")
    known = with_ids.where(F.col("ent_num").isNotNull())
    new = assign_consecutive_ids(with_ids.where(F.col("ent_num").isNull()).drop("ent_num"),
                                 ["entity_id", "name"], base, "ent_num")
    return known.unionByName(new)


def ownership_spec(clock: RunClock) -> MergeSpec:
    """Column assignments of the ownership list for each action."""
    local, utc, actor = clock.local, clock.utc, F.lit(config.ACTOR)
    null_s, null_ts, empty = F.lit(None).cast("string"), F.lit(None).cast("timestamp_ntz"), F.lit("")
    insert = {
        "ent_num": src("ent_num"), "group_id": F.lit(config.OWNERSHIP_GROUP).cast("long"),
        "spec_name": src("name"), "remark": key_as_text(src("entity_id")), "updated_date": src("updated_date"),
        "d_ind": F.lit("N"), "tax_id": empty, "tax_id_cd": empty, "ident": null_s, "ident_o": null_s,
        "id_num": empty, "dob": null_s, "address": src("reference"), "state": empty, "country": null_s,
        "source": F.lit(config.OWNERSHIP_SOURCE), "enter_flag": F.lit(config.ENTER_FLAG), "cre_user_id": actor,
        "approved_by": actor, "del_user_id": null_s, "approve_del_user_id": null_s, "cre_date": local,
        "approved_date": local, "del_date": null_ts, "approve_del_date": null_ts, "cre_date_utc": utc,
        "approved_date_utc": utc, "del_date_utc": null_ts, "approve_del_date_utc": null_ts,
        "updated_date_utc": utc, "iss_by": empty,
    }
    update = {
        "d_ind": F.lit("N"), "updated_date": src("updated_date"), "del_user_id": null_s, "del_date": null_ts,
        "approve_del_user_id": null_s, "approve_del_date": null_ts, "del_date_utc": null_ts,
        "enter_flag": F.lit(config.ENTER_FLAG), "updated_date_utc": utc, "address": src("reference"),
        "state": empty, "country": null_s, "ident": null_s, "id_num": null_s, "dob": null_s,
    }
    delete = {
        "d_ind": F.lit("Y"), "del_user_id": actor, "del_date": local, "approve_del_user_id": actor,
        "approve_del_date": local, "del_date_utc": utc,
    }
    return MergeSpec(columns=OWNERSHIP_COLUMNS, insert=insert, update=update, delete=delete)


def ownership_list(list_entries: DataFrame) -> DataFrame:
    return list_entries.where(F.col("list_name") == "ownership")


def ownership_merge_conflicts(snapshot_rows: DataFrame, list_entries: DataFrame) -> DataFrame:
    """Group-27 rows that a snapshot row fanned out over several active entries would change.

    ``copies`` is the number of active entries the snapshot row found; such a
    row would update each matched entry once per copy.  Unchanged duplicates
    are not conflicts.
    """
    fan = (existing_ownership_ids(snapshot_rows, list_entries).where(F.col("ent_num").isNotNull())
           .groupBy("entity_id", "name").agg(F.count(F.lit(1)).cast("int").alias("copies"))
           .where(F.col("copies") >= 2))
    fanned = snapshot_rows.join(fan, ["entity_id", "name"], "inner")
    in_group, _ = scope(ownership_list(list_entries), "group_id", config.OWNERSHIP_GROUP)
    diff = diff_snapshot(in_group.select(*OWNERSHIP_COLUMNS), fanned)
    return (diff.where(F.col("action").isin("update", "reactivate"))
                .select(F.col("t_ent_num").alias("ent_num"), F.col("t_spec_name").alias("spec_name"),
                        F.col("t_remark").alias("remark"), F.col("s_copies").alias("copies")))


def sync_ownership(snapshot_rows: DataFrame, list_entries: DataFrame, clock: RunClock = RunClock(),
                   allow_empty: bool = True, on_conflict: str = "fail", held: DataFrame | None = None) -> SyncResult:
    """Number the ownership snapshot and reconcile it with group 27.

    A snapshot row whose key finds several active entries would update each
    of them once per entry found.  With ``on_conflict="fail"`` (the default)
    the run stops with :class:`MergeConflictError` when that would change a
    row; with ``"reduce"`` the snapshot keeps one row per key (the least id)
    so every entry is reconciled once, and the conflicts are returned in
    ``SyncResult.conflicts`` for review.  Entries named in ``held`` (entity_id,
    name) stay as they are though the snapshot lacks them.
    """
    if on_conflict not in ("fail", "reduce"):
        raise ValueError("on_conflict must be 'fail' or 'reduce'")
    # The snapshot feeds the conflict check, the id lookup and the merge: write it once.
    snapshot_rows = materialize(snapshot_rows, "ownership_snapshot")
    require_snapshot(snapshot_rows, allow_empty)
    conflicts = ownership_merge_conflicts(snapshot_rows, list_entries)
    if on_conflict == "fail" and not conflicts.isEmpty():
        raise MergeConflictError("ownership entries would be updated more than once; fix the duplicate list keys")
    numbered = allocate_ownership_ids(snapshot_rows, list_entries)
    target = ownership_list(list_entries)
    in_group, passing = scope(target, "group_id", config.OWNERSHIP_GROUP)
    spec = ownership_spec(clock)
    diff = diff_snapshot(in_group.select(*OWNERSHIP_COLUMNS), numbered, spec)
    # List and log are both read from the diff: write it once.
    diff = materialize(diff if held is None else hold_entries(diff, held), "ownership_diff")
    changes = change_frame(diff, spec)
    state = changes.select("after.*").unionByName(passing.select(*OWNERSHIP_COLUMNS))
    log = log_rows(changes, [(c, c) for c in OWNERSHIP_LOG_COLUMNS]
                   + [("user_id", F.lit(config.ACTOR)), ("action_cd", F.col("action_cd")),
                      ("action_dt", clock.utc), ("action_dt_utc", clock.utc)])
    return SyncResult(diff=diff, changes=changes, state=state, log=log, conflicts=conflicts)


# -- jobs over a table folder ------------------------------------------------

def owned_controlled_entities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return owned_controlled_entities(t.feed_entities, t.feed_categories)


def non_osn_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return non_osn_names(t.feed_names, t.feed_alt_names).select("entity_id", "name", "alt_num", "updated_date")


def entity_reference_string_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return entity_reference_string(Tables(spark, tables_dir).feed_refs)


def reference_overflow_entities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reference_overflow_entities(Tables(spark, tables_dir).feed_refs)


def ownership_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ownership_snapshot(Tables(spark, tables_dir)).rows


def existing_ownership_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return existing_ownership_ids(ownership_snapshot(t).rows, t.list_entries)


def allocate_ownership_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return allocate_ownership_ids(ownership_snapshot(t).rows, t.list_entries).select("entity_id", "name", "ent_num")


def ownership_merge_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ownership_merge_conflicts(ownership_snapshot(t).rows, t.list_entries)


def ownership_sync_actions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What one ownership sync changes (conflicting keys reconciled once)."""
    from listsync.plans.main_flow import sync_actions
    t = Tables(spark, tables_dir)
    result = sync_ownership(ownership_snapshot(t).rows, t.list_entries, on_conflict="reduce")
    return sync_actions(result.changes)

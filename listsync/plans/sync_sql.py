"""DuckDB SQL stating what the list syncs return, for the default run
parameters: group 1, clock 2026-07-01 00:00:00 UTC, zone Asia/Taipei (so the
local time is 08:00) and actor 'System Admin'."""

from listsync.plans.feed_sql import MAIN_SNAPSHOT_CTES, OWNERSHIP_SNAPSHOT_CTES

UTC = "TIMESTAMP '2026-07-01 00:00:00'"
LOCAL = "TIMESTAMP '2026-07-01 08:00:00'"

LIST_COLUMNS = ("ent_num", "group_id", "spec_name", "remark", "updated_date", "d_ind", "tax_id", "tax_id_cd",
                "ident", "ident_o", "id_num", "dob", "address", "state", "country", "source", "enter_flag",
                "cre_user_id", "approved_by", "del_user_id", "approve_del_user_id", "cre_date", "approved_date",
                "del_date", "approve_del_date", "cre_date_utc", "approved_date_utc", "del_date_utc",
                "approve_del_date_utc", "updated_date_utc")


def _diff(target: str, source: str) -> str:
    """Full outer join of list rows and snapshot rows (columns prefixed ``s_``) with each row's action."""
    return f"""
diff AS (
  SELECT t.*, s.*, t._t IS NOT NULL AS in_t, s._s IS NOT NULL AS in_s
  FROM (SELECT *, true AS _t FROM {target}) t
  FULL OUTER JOIN (SELECT *, true AS _s FROM {source}) s
    ON rtrim(t.spec_name) = s.s_name AND t.remark = CAST(s.s_entity_id AS VARCHAR)),
acted AS (
  SELECT *, CASE WHEN in_t AND in_s AND d_ind = 'Y' THEN 'reactivate'
                 WHEN in_t AND in_s AND s_date <> updated_date THEN 'update'
                 WHEN in_t AND NOT in_s AND d_ind = 'N' THEN 'soft_delete'
                 WHEN NOT in_t AND in_s THEN 'insert' END AS action
  FROM diff)"""


_MAIN_SOURCE = """(SELECT entity_id AS s_entity_id, name AS s_name, updated_date AS s_date, address AS s_address,
         city AS s_city, country AS s_country, ident_type AS s_ident_type, ident_number AS s_ident_number,
         dob AS s_dob, gender AS s_gender FROM snapshot)"""


def _keep_or(column: str, update: str | None = None, delete: str | None = None) -> str:
    expr = "CASE"
    if update is not None:
        expr += f" WHEN action IN ('update', 'reactivate') THEN {update}"
    if delete is not None:
        expr += f" WHEN action = 'soft_delete' THEN {delete}"
    return f"{expr} ELSE {column} END AS {column}" if expr != "CASE" else column


_COMMON_UPDATE = {
    "updated_date": ("s_date", None), "d_ind": ("'N'", "'Y'"),
    "del_user_id": ("NULL", "'System Admin'"), "approve_del_user_id": ("NULL", "'System Admin'"),
    "del_date": ("NULL", LOCAL), "approve_del_date": ("NULL", LOCAL), "del_date_utc": ("NULL", UTC),
    "enter_flag": ("'D'", None), "updated_date_utc": (UTC, None),
}

MAIN_UPDATE = {**_COMMON_UPDATE, "address": ("s_address", None), "state": ("coalesce(s_city, '')", None),
               "country": ("s_country", None), "ident": ("s_ident_type", None), "id_num": ("s_ident_number", None),
               "dob": ("s_dob", None), "gender": ("s_gender", None)}

OWNERSHIP_UPDATE = {**_COMMON_UPDATE, "address": ("s_reference", None), "state": ("''", None),
                    "country": ("NULL", None), "ident": ("NULL", None), "id_num": ("NULL", None),
                    "dob": ("NULL", None)}

MAIN_INSERT = {
    "ent_num": "new_id", "group_id": "CAST(1 AS BIGINT)", "spec_name": "s_name",
    "remark": "CAST(s_entity_id AS VARCHAR)", "updated_date": "s_date", "d_ind": "'N'", "tax_id": "NULL",
    "tax_id_cd": "NULL", "ident": "s_ident_type", "ident_o": "NULL", "id_num": "s_ident_number", "dob": "s_dob",
    "address": "s_address", "state": "coalesce(s_city, '')", "country": "s_country", "source": "NULL",
    "enter_flag": "'D'", "cre_user_id": "'System Admin'", "approved_by": "'System Admin'",
    "del_user_id": "'System Admin'", "approve_del_user_id": "'System Admin'", "cre_date": LOCAL,
    "approved_date": LOCAL, "del_date": LOCAL, "approve_del_date": LOCAL, "cre_date_utc": UTC,
    "approved_date_utc": UTC, "del_date_utc": "NULL", "approve_del_date_utc": "NULL", "updated_date_utc": LOCAL,
    "gender": "s_gender",
}

OWNERSHIP_INSERT = {
    "ent_num": "s_ent_num", "group_id": "CAST(27 AS BIGINT)", "spec_name": "s_name",
    "remark": "CAST(s_entity_id AS VARCHAR)", "updated_date": "s_date", "d_ind": "'N'", "tax_id": "''",
    "tax_id_cd": "''", "ident": "NULL", "ident_o": "NULL", "id_num": "''", "dob": "NULL",
    "address": "s_reference", "state": "''", "country": "NULL", "source": "'Sanctions Control Ownership'",
    "enter_flag": "'D'", "cre_user_id": "'System Admin'", "approved_by": "'System Admin'",
    "del_user_id": "NULL", "approve_del_user_id": "NULL", "cre_date": LOCAL, "approved_date": LOCAL,
    "del_date": "NULL", "approve_del_date": "NULL", "cre_date_utc": UTC, "approved_date_utc": UTC,
    "del_date_utc": "NULL", "approve_del_date_utc": "NULL", "updated_date_utc": UTC, "iss_by": "''",
}

_TYPES = {c: ("BIGINT" if c in ("ent_num", "group_id") else
              "TIMESTAMP" if c.endswith("_date") or c.endswith("_utc") else "VARCHAR")
          for c in LIST_COLUMNS + ("gender", "iss_by")}
_TYPES["updated_date"] = "VARCHAR"


def _after(columns, update: dict) -> str:
    parts = []
    for c in columns:
        u, d = update.get(c, (None, None))
        expr = _keep_or(c, u, d)
        parts.append(f"CAST({expr.rsplit(' AS ', 1)[0]} AS {_TYPES[c]}) AS {c}" if " AS " in expr else
                     f"CAST({c} AS {_TYPES[c]}) AS {c}")
    return ", ".join(parts)


def _insert(columns, insert: dict) -> str:
    return ", ".join(f"CAST({insert[c]} AS {_TYPES[c]}) AS {c}" for c in columns)


MAIN_COLUMNS = LIST_COLUMNS + ("gender",)
OWNERSHIP_COLUMNS = LIST_COLUMNS + ("iss_by",)

MAIN_SYNC_CTES = f"""{MAIN_SNAPSHOT_CTES},
main_target AS (SELECT * FROM list_entries WHERE list_name = 'main' AND group_id = 1),
{_diff('main_target', _MAIN_SOURCE)[1:]},
main_base AS (SELECT coalesce(max(ent_num), 0) AS b FROM list_entries WHERE list_name = 'main'),
main_numbered AS (
  SELECT *, CASE WHEN action = 'insert'
                 THEN (SELECT b FROM main_base) + row_number() OVER (PARTITION BY action = 'insert'
                                                                     ORDER BY s_entity_id, s_name) END AS new_id
  FROM acted),
main_changes AS (
  SELECT action, CASE WHEN action = 'insert' THEN new_id ELSE ent_num END AS after_ent_num,
         CASE WHEN action = 'insert' THEN s_entity_id ELSE try_cast(remark AS BIGINT) END AS act_entity,
         CASE WHEN action = 'insert' THEN s_name WHEN action = 'soft_delete' THEN spec_name ELSE s_name END
           AS act_name,
         * EXCLUDE (action)
  FROM main_numbered),
main_state AS (
  SELECT {_after(MAIN_COLUMNS, MAIN_UPDATE)} FROM main_changes WHERE action IS DISTINCT FROM 'insert'
  UNION ALL
  SELECT {_insert(MAIN_COLUMNS, MAIN_INSERT)} FROM main_changes WHERE action = 'insert'
  UNION ALL
  SELECT {", ".join(MAIN_COLUMNS)} FROM list_entries WHERE list_name = 'main' AND (group_id IS NULL OR group_id <> 1)),
main_log AS (
  SELECT {", ".join(c if c not in ("cre_date", "cre_date_utc") else f"{c} AS " + c.replace("cre_date", "creation_date")
                    for c in MAIN_COLUMNS if c not in ("tax_id", "tax_id_cd", "source"))},
         CASE WHEN action IN ('insert', 'reactivate') THEN '01' WHEN action = 'update' THEN '02' ELSE '03' END
           AS action_cd,
         {UTC} AS action_dt
  FROM (SELECT {", ".join(MAIN_COLUMNS)}, action FROM main_changes WHERE action IS NOT NULL AND action <> 'insert'
        UNION ALL
        SELECT {_insert(MAIN_COLUMNS, MAIN_INSERT)}, action FROM main_changes WHERE action = 'insert'))"""

MAIN_LIST_DIFF_SQL = f"""WITH {MAIN_SNAPSHOT_CTES},
main_target AS (SELECT * FROM list_entries WHERE list_name = 'main' AND group_id = 1),
{_diff('main_target', _MAIN_SOURCE)[1:]}
SELECT s_entity_id AS entity_id, s_name AS name, ent_num, remark,
       CASE WHEN in_t AND in_s THEN 'both' WHEN in_t THEN 'target' ELSE 'source' END AS side
FROM acted"""

_ACTION_CODE = ("CASE WHEN action IN ('insert', 'reactivate') THEN '01' WHEN action = 'update' THEN '02' "
                "ELSE '03' END")

MAIN_SYNC_ACTIONS_SQL = f"""WITH {MAIN_SYNC_CTES}
SELECT act_entity AS entity_id, act_name AS name, after_ent_num AS ent_num, action, {_ACTION_CODE} AS action_cd
FROM main_changes WHERE action IS NOT NULL"""

SYNC_MAIN_LIST_SQL = f"WITH {MAIN_SYNC_CTES} SELECT * FROM main_state"

MAIN_CHANGE_LOG_SQL = f"WITH {MAIN_SYNC_CTES} SELECT * FROM main_log"

OWNERSHIP_IDS_CTES = f"""{OWNERSHIP_SNAPSHOT_CTES},
own_active AS (SELECT * FROM list_entries WHERE list_name = 'ownership' AND group_id = 27 AND d_ind = 'N'),
own_existing AS (
  SELECT s.entity_id, s.name, a.ent_num FROM osnap s
  LEFT JOIN own_active a ON rtrim(a.spec_name) = s.name AND try_cast(a.remark AS BIGINT) = s.entity_id),
own_found AS (SELECT entity_id, name, min(ent_num) AS ent_num FROM own_existing GROUP BY 1, 2),
own_base AS (SELECT coalesce(max(ent_num), 0) AS b FROM list_entries WHERE list_name = 'ownership'),
own_alloc AS (
  SELECT s.*, f.ent_num FROM osnap s JOIN own_found f USING (entity_id, name) WHERE f.ent_num IS NOT NULL
  UNION ALL
  SELECT s.*, (SELECT b FROM own_base) + row_number() OVER (ORDER BY s.entity_id, s.name) AS ent_num
  FROM osnap s JOIN own_found f USING (entity_id, name) WHERE f.ent_num IS NULL),
own_fan AS (SELECT entity_id, name, count(ent_num) AS copies FROM own_existing GROUP BY 1, 2
            HAVING count(ent_num) >= 2)"""

EXISTING_OWNERSHIP_IDS_SQL = f"WITH {OWNERSHIP_IDS_CTES} SELECT * FROM own_existing"

ALLOCATE_OWNERSHIP_IDS_SQL = f"WITH {OWNERSHIP_IDS_CTES} SELECT entity_id, name, ent_num FROM own_alloc"

OWNERSHIP_MERGE_CONFLICTS_SQL = f"""WITH {OWNERSHIP_IDS_CTES}
SELECT t.ent_num, t.spec_name, t.remark, CAST(f.copies AS INTEGER) AS copies
FROM list_entries t
JOIN osnap s ON rtrim(t.spec_name) = s.name AND t.remark = CAST(s.entity_id AS VARCHAR)
JOIN own_fan f ON f.entity_id = s.entity_id AND f.name = s.name
WHERE t.list_name = 'ownership' AND t.group_id = 27 AND (t.d_ind = 'Y' OR s.updated_date <> t.updated_date)"""

_OWN_SOURCE = """(SELECT entity_id AS s_entity_id, name AS s_name, updated_date AS s_date, reference AS s_reference,
         ent_num AS s_ent_num FROM own_alloc)"""

OWNERSHIP_SYNC_CTES = f"""{OWNERSHIP_IDS_CTES},
own_target AS (SELECT * FROM list_entries WHERE list_name = 'ownership' AND group_id = 27),
{_diff('own_target', _OWN_SOURCE)[1:].replace('diff AS', 'odiff AS').replace('FROM diff', 'FROM odiff').replace('acted AS', 'oacted AS')},
own_changes AS (
  SELECT action, CASE WHEN action = 'insert' THEN s_ent_num ELSE ent_num END AS after_ent_num,
         CASE WHEN action = 'insert' THEN s_entity_id ELSE try_cast(remark AS BIGINT) END AS act_entity,
         CASE WHEN action = 'insert' THEN s_name WHEN action = 'soft_delete' THEN spec_name ELSE s_name END
           AS act_name,
         * EXCLUDE (action)
  FROM oacted),
own_state AS (
  SELECT {_after(OWNERSHIP_COLUMNS, OWNERSHIP_UPDATE)} FROM own_changes WHERE action IS DISTINCT FROM 'insert'
  UNION ALL
  SELECT {_insert(OWNERSHIP_COLUMNS, OWNERSHIP_INSERT)} FROM own_changes WHERE action = 'insert'
  UNION ALL
  SELECT {", ".join(OWNERSHIP_COLUMNS)} FROM list_entries
  WHERE list_name = 'ownership' AND (group_id IS NULL OR group_id <> 27)),
own_log AS (
  SELECT {", ".join(c for c in OWNERSHIP_COLUMNS if c not in ("cre_date", "cre_date_utc", "updated_date_utc"))},
         'System Admin' AS user_id, {_ACTION_CODE} AS action_cd, {UTC} AS action_dt, {UTC} AS action_dt_utc
  FROM (SELECT {", ".join(OWNERSHIP_COLUMNS)}, action FROM own_changes WHERE action IS NOT NULL AND action <> 'insert'
        UNION ALL
        SELECT {_insert(OWNERSHIP_COLUMNS, OWNERSHIP_INSERT)}, action FROM own_changes WHERE action = 'insert'))"""

OWNERSHIP_SYNC_ACTIONS_SQL = f"""WITH {OWNERSHIP_SYNC_CTES}
SELECT act_entity AS entity_id, act_name AS name, after_ent_num AS ent_num, action, {_ACTION_CODE} AS action_cd
FROM own_changes WHERE action IS NOT NULL"""

SYNC_OWNERSHIP_LIST_SQL = f"WITH {OWNERSHIP_SYNC_CTES} SELECT * FROM own_state"

OWNERSHIP_CHANGE_LOG_SQL = f"WITH {OWNERSHIP_SYNC_CTES} SELECT * FROM own_log"

SYNC_ALL_LISTS_SQL = f"""WITH {MAIN_SYNC_CTES},{OWNERSHIP_SYNC_CTES[OWNERSHIP_SYNC_CTES.index('owned AS'):]}
SELECT 'main' AS list_name, action_cd, count(*) AS rows FROM main_log GROUP BY 1, 2
UNION ALL
SELECT 'ownership' AS list_name, action_cd, count(*) AS rows FROM own_log GROUP BY 1, 2"""


def _every_group(ctes: str) -> str:
    """The sync of group 1 turned into one of each group: snapshot rows are matched and inserted within groups."""
    groups = "(SELECT DISTINCT group_id AS s_group FROM list_entries WHERE list_name = 'main' AND group_id IS NOT NULL)"
    for one, every in (("AND group_id = 1)", "AND group_id IS NOT NULL)"),
                       ("gender AS s_gender FROM snapshot)", f"gender AS s_gender, s_group FROM snapshot, {groups})"),
                       ("AND t.remark = CAST", "AND t.group_id = s.s_group AND t.remark = CAST"),
                       ("ORDER BY s_entity_id", "ORDER BY s_group, s_entity_id"), ("CAST(1 AS BIGINT)", "s_group"),
                       ("(group_id IS NULL OR group_id <> 1)", "group_id IS NULL")):
        assert one in ctes
        ctes = ctes.replace(one, every)
    return ctes


MAIN_SYNC_ALL_GROUPS_SQL = f"WITH {_every_group(MAIN_SYNC_CTES)} SELECT * FROM main_state"


def _holding(ctes: str, selected: str, synced: str) -> str:
    """A sync that deletes no entry whose name the feed selects, though it isn't synced."""
    gone = "WHEN in_t AND NOT in_s AND d_ind = 'N'"
    assert gone in ctes
    return ctes.replace(gone, f"""{gone} AND NOT coalesce(rtrim(spec_name) || chr(1) || remark IN (
    SELECT rtrim(name) || chr(1) || entity_id FROM {selected} WHERE name IS NOT NULL
    EXCEPT SELECT name || chr(1) || entity_id FROM {synced}), false)""")


_OWNED_NAMES = "(SELECT * FROM non_osn WHERE entity_id IN (SELECT entity_id FROM owned))"

CONTINUE_PUBLISHED_LISTS_SQL = f"""WITH list_entries AS (
  SELECT * EXCLUDE (run_id) FROM list_versions
  WHERE run_id = (SELECT max(run_id) FROM sync_runs WHERE published_at IS NOT NULL)),
{_holding(MAIN_SYNC_CTES, 'sel', 'snapshot')},
{_holding(OWNERSHIP_SYNC_CTES, _OWNED_NAMES, 'osnap')},
both_lists AS (
  SELECT 'main' AS list_name, *, NULL AS iss_by FROM main_state
  UNION ALL BY NAME SELECT 'ownership' AS list_name, *, NULL AS gender FROM own_state)
SELECT list_name, ent_num, group_id, spec_name, remark, updated_date, d_ind, tax_id, tax_id_cd, ident, ident_o, id_num,
       dob, address, state, country, source, enter_flag, gender, iss_by, cre_user_id, approved_by, del_user_id,
       approve_del_user_id, cre_date, approved_date, del_date, approve_del_date, cre_date_utc, approved_date_utc,
       del_date_utc, approve_del_date_utc, updated_date_utc
FROM both_lists"""

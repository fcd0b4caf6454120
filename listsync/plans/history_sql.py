"""DuckDB SQL stating what the jobs over list versions and feed deliveries return."""

from listsync.plans.screening_sql import STORE_ROWS_CTE

_CONTENT = ("list_name, ent_num, group_id, spec_name, remark, updated_date, d_ind, tax_id, tax_id_cd, ident, ident_o, "
            "id_num, dob, address, state, country, source, enter_flag, gender, iss_by, cre_user_id, approved_by, "
            "del_user_id, approve_del_user_id, cre_date, approved_date, del_date, approve_del_date, cre_date_utc, "
            "approved_date_utc, del_date_utc, approve_del_date_utc, updated_date_utc")

# The newest published run and the one before it, with their versions.
TWO_VERSIONS_CTE = """
newer AS (SELECT max(run_id) AS run_id FROM sync_runs WHERE published_at IS NOT NULL),
older AS (SELECT max(run_id) AS run_id FROM sync_runs
          WHERE published_at IS NOT NULL AND run_id < (SELECT run_id FROM newer)),
n AS (SELECT * EXCLUDE (run_id) FROM list_versions WHERE run_id = (SELECT run_id FROM newer)),
o AS (SELECT * EXCLUDE (run_id) FROM list_versions WHERE run_id = (SELECT run_id FROM older))"""

LIST_VERSION_DIFF_SQL = f"""WITH {TWO_VERSIONS_CTE}
SELECT {_CONTENT}, count(*) FILTER (WHERE after = 0) AS copies_before, count(*) FILTER (WHERE after = 1) AS copies_after
FROM (SELECT *, 0 AS after FROM o UNION ALL SELECT *, 1 AS after FROM n)
GROUP BY ALL HAVING count(*) FILTER (WHERE after = 0) <> count(*) FILTER (WHERE after = 1)"""

_ENTRY = "list_name, ent_num, group_id, spec_name, remark"

LOG_REPLAY_CHECK_SQL = f"""WITH {TWO_VERSIONS_CTE},
log AS (SELECT * FROM list_logs WHERE run_id = (SELECT run_id FROM newer)),
parts AS (
  SELECT {_ENTRY}, count(*) FILTER (WHERE d_ind = 'N') AS ra, 0 AS ca, count(*) AS rr, 0 AS cr, 0 AS ch, 0 AS lo
  FROM o GROUP BY ALL
  UNION ALL
  SELECT {_ENTRY}, 0, count(*) FILTER (WHERE d_ind = 'N'), 0, count(*), 0, 0 FROM n GROUP BY ALL
  UNION ALL
  SELECT {_ENTRY}, 0, 0, 0, 0, count(*), 0 FROM (SELECT * FROM n EXCEPT ALL SELECT * FROM o) GROUP BY ALL
  UNION ALL
  SELECT {_ENTRY}, count(*) FILTER (WHERE action_cd = '01')
                   + count(*) FILTER (WHERE action_cd = '02' AND d_ind IS DISTINCT FROM 'N')
                   - count(*) FILTER (WHERE action_cd = '03'),
         0, count(*) FILTER (WHERE action_cd = '01' AND d_ind IS DISTINCT FROM 'Y'), 0, 0, count(*)
  FROM log GROUP BY ALL)
SELECT {_ENTRY}, sum(ra) AS replayed_active, sum(ca) AS current_active, sum(rr) AS replayed_rows,
       sum(cr) AS current_rows, sum(ch) AS changed_rows, sum(lo) AS logged_rows
FROM parts GROUP BY {_ENTRY}
HAVING sum(ra) <> sum(ca) OR sum(rr) <> sum(cr) OR sum(ch) <> sum(lo)"""

# A stretch starts where the run before doesn't list the entry, and ends at the next run that doesn't.
LISTING_HISTORY_SQL = """
WITH runs AS (SELECT run_id, run_ts, row_number() OVER (ORDER BY run_id) AS n FROM sync_runs WHERE published_at IS NOT NULL),
listed AS (
  SELECT DISTINCT list_name, group_id, rtrim(spec_name, ' ') AS name, remark, n
  FROM list_versions JOIN runs USING (run_id)
  WHERE d_ind = 'N' AND list_name IS NOT NULL AND group_id IS NOT NULL AND spec_name IS NOT NULL AND remark IS NOT NULL),
starts AS (
  SELECT * FROM listed l WHERE NOT EXISTS (
    SELECT 1 FROM listed b WHERE b.list_name = l.list_name AND b.group_id = l.group_id AND b.name = l.name
                             AND b.remark = l.remark AND b.n = l.n - 1)),
ends AS (
  SELECT s.list_name, s.group_id, s.name, s.remark, s.n, min(r.n) AS until
  FROM starts s JOIN runs r ON r.n > s.n
  WHERE NOT EXISTS (
    SELECT 1 FROM listed b WHERE b.list_name = s.list_name AND b.group_id = s.group_id AND b.name = s.name
                             AND b.remark = s.remark AND b.n = r.n)
  GROUP BY ALL)
SELECT s.list_name, s.group_id, s.name, s.remark, f.run_id AS from_run, f.run_ts AS listed_from,
       u.run_id AS until_run, u.run_ts AS listed_until
FROM starts s JOIN runs f ON f.n = s.n
LEFT JOIN ends e ON e.list_name = s.list_name AND e.group_id = s.group_id AND e.name = s.name AND e.remark = s.remark
                AND e.n = s.n
LEFT JOIN runs u ON u.n = e.until"""

FEED_SNAPSHOT_DELTA_SQL = """
WITH dates AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS before
               FROM (SELECT DISTINCT snapshot_date FROM feed_snapshots)),
items AS (SELECT snapshot_date, entity_id, rtrim(name, ' ') AS name, max(updated_date) AS date
          FROM feed_snapshots WHERE name IS NOT NULL GROUP BY ALL),
now AS (SELECT d.snapshot_date AS at, i.* FROM dates d JOIN items i USING (snapshot_date) WHERE before IS NOT NULL),
past AS (SELECT d.snapshot_date AS at, i.* FROM dates d JOIN items i ON i.snapshot_date = d.before)
SELECT coalesce(n.at, p.at) AS snapshot_date, coalesce(n.entity_id, p.entity_id) AS entity_id,
       coalesce(n.name, p.name) AS name,
       CASE WHEN p.at IS NULL THEN 'added' WHEN n.at IS NULL THEN 'dropped' ELSE 'changed' END AS change,
       p.date AS old_date, n.date AS new_date
FROM now n FULL JOIN past p ON n.at = p.at AND n.entity_id = p.entity_id AND n.name = p.name
WHERE n.at IS NULL OR p.at IS NULL OR n.date IS DISTINCT FROM p.date"""


# Parties of stored messages, and names compared by brute force: every pair whose sizes allow a hit.
_PARTIES_CTE = f"""{STORE_ROWS_CTE},
parties AS (
  SELECT * FROM (
    SELECT id, created_date, 'debtor' AS party_role,
           lower(trim(regexp_extract(raw_message, '<Dbtr><Nm>(.*?)</Nm>', 1, 's'))) AS party_name FROM store_rows
    UNION ALL
    SELECT id, created_date, 'creditor', lower(trim(regexp_extract(raw_message, '<Cdtr><Nm>(.*?)</Nm>', 1, 's')))
    FROM store_rows)
  WHERE party_name <> '')"""

_SIMILAR_CTE = """
party_grams AS (
  SELECT party_name, list_distinct([substring(party_name, i, 3) for i in range(1, length(party_name) - 1)]) AS g
  FROM (SELECT DISTINCT party_name FROM parties)),
name_grams AS (
  SELECT listed_name, list_distinct([substring(listed_name, i, 3) for i in range(1, length(listed_name) - 1)]) AS h
  FROM (SELECT DISTINCT listed_name FROM listed)),
near AS (
  SELECT party_name, listed_name, len(list_intersect(g, h)) AS shared, len(g) + len(h) AS total
  FROM party_grams JOIN name_grams ON 5 * len(g) >= 4 * len(h) AND 5 * len(h) >= 4 * len(g) AND len(g) > 0),
similar_names AS (
  SELECT party_name, listed_name, shared / (total - shared) AS similarity FROM near WHERE shared / (total - shared) >= 0.8
  UNION
  SELECT party_name, listed_name, 1.0 FROM party_grams JOIN name_grams ON party_name = listed_name)"""

_PAIRS_CTE = """
pairs AS (SELECT m.id, r.* FROM store_rows m JOIN screen_results r
          ON m.client_reference_no = r.transaction_ref OR m.id = r.original_message_id)"""

SCREENING_PARTY_HITS_BY_RULE_SQL = f"""WITH {_PARTIES_CTE},
listed AS (SELECT DISTINCT lower(trim(spec_name)) AS listed_name FROM list_entries WHERE d_ind = 'N' AND trim(spec_name) <> ''),
{_SIMILAR_CTE[1:]},{_PAIRS_CTE},
hits AS (SELECT DISTINCT id, listed_name FROM parties JOIN similar_names USING (party_name))
SELECT r.rule_id, count(DISTINCT p.id) AS messages,
       count(DISTINCT p.id) FILTER (WHERE p.detected_name IS NOT NULL) AS engine_messages,
       count(DISTINCT p.id) FILTER (WHERE p.id IN (SELECT id FROM hits)) AS party_messages,
       count(DISTINCT p.id) FILTER (WHERE p.id IN (SELECT id FROM hits) AND p.id IN (
         SELECT q.id FROM pairs q WHERE q.rule_id = r.rule_id AND q.detected_name IS NOT NULL)) AS both_messages,
       count(DISTINCT (h.id, h.listed_name)) FILTER (WHERE h.id IS NOT NULL) AS same_name
FROM (SELECT DISTINCT rule_id FROM screen_results) r LEFT JOIN pairs p ON p.rule_id = r.rule_id
LEFT JOIN hits h ON h.id = p.id AND h.listed_name = lower(trim(p.detected_name))
GROUP BY r.rule_id"""

MISSED_LIST_HITS_SQL = f"""WITH {_PARTIES_CTE},
listed AS (
  SELECT DISTINCT run_id, lower(trim(spec_name)) AS listed_name
  FROM list_versions JOIN sync_runs USING (run_id) WHERE published_at IS NOT NULL AND d_ind = 'N' AND trim(spec_name) <> ''),
{_SIMILAR_CTE[1:]},{_PAIRS_CTE},
placed AS (SELECT p.*, (SELECT max(s.run_id) FROM sync_runs s WHERE s.published_at <= p.created_date) AS run_id FROM parties p)
SELECT DISTINCT id, listed_name, run_id, created_date, id IN (SELECT id FROM pairs) AS screened
FROM placed JOIN similar_names USING (party_name) JOIN listed USING (run_id, listed_name)
WHERE id NOT IN (SELECT id FROM pairs WHERE lower(hit_result) = 'true')"""

LOOKBACK_SCREENING_SQL = f"""WITH {_PARTIES_CTE},{TWO_VERSIONS_CTE},
listed AS (SELECT DISTINCT lower(trim(spec_name)) AS listed_name FROM n WHERE d_ind = 'N' AND trim(spec_name) <> ''
           EXCEPT SELECT lower(trim(spec_name)) FROM o WHERE d_ind = 'N'),
{_SIMILAR_CTE[1:]}
SELECT id, party_role, listed_name, party_name, similarity, created_date
FROM parties JOIN similar_names USING (party_name)
WHERE created_date < (SELECT run_ts FROM sync_runs WHERE run_id = (SELECT run_id FROM newer))"""

DELISTED_NAME_HITS_SQL = """
WITH runs AS (SELECT run_id, published_at FROM sync_runs WHERE published_at IS NOT NULL),
listed AS (SELECT DISTINCT run_id, lower(trim(spec_name)) AS name FROM list_versions JOIN runs USING (run_id)
           WHERE d_ind = 'N' AND trim(spec_name) <> ''),
placed AS (
  SELECT * EXCLUDE (detected_name), lower(trim(detected_name)) AS detected_name,
         (SELECT max(run_id) FROM runs WHERE published_at <= screened_at) AS run_id
  FROM screen_results),
past AS (SELECT p.*, (SELECT max(l.run_id) FROM listed l WHERE l.name = p.detected_name AND l.run_id < p.run_id) AS last_run
         FROM placed p)
SELECT log_id, transaction_ref, original_message_id, detected_name, hit_result, manual_action, screened_at, run_id, last_run,
       (SELECT arg_min(published_at, run_id) FROM runs r WHERE r.run_id > past.last_run) AS delisted_at
FROM past
WHERE last_run IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM listed l WHERE l.name = past.detected_name AND l.run_id = past.run_id)"""

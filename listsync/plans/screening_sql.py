"""DuckDB SQL stating what the screening and list jobs return (default parameters)."""

# One row per message id: the greatest created_date, then the greatest body.
STORE_ROWS_CTE = """
store_rows AS (
  SELECT id, client_reference_no, channel, created_date, raw_message
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_date DESC, raw_message DESC,
                                     client_reference_no DESC NULLS LAST, channel DESC NULLS LAST) AS rn
        FROM pay_messages WHERE id IS NOT NULL)
  WHERE rn = 1)"""

RECENT_SCREENINGS_SQL = """
WITH m AS (SELECT id, client_reference_no, channel, created_date, raw_message FROM pay_messages
           WHERE created_date >= TIMESTAMP '2026-06-15 00:00:00' AND contains(client_reference_no, 'pacs.008'))
SELECT m.*, r.log_id, r.hit_result, r.detected_name, r.rule_id, r.rule_name, r.manual_action
FROM m LEFT JOIN screen_results r ON m.client_reference_no = r.transaction_ref OR m.id = r.original_message_id
ORDER BY m.created_date DESC, m.id, r.log_id NULLS FIRST
LIMIT 100"""

SEARCH_MESSAGES_SQL = """
SELECT client_reference_no, created_date, raw_message FROM pay_messages
WHERE created_date >= TIMESTAMP '2026-06-20 00:00:00'
  AND (contains(raw_message, 'False Hit') OR contains(raw_message, 'false hit') OR contains(raw_message, 'Not Match'))
ORDER BY created_date DESC"""

SCREENING_OR_JOIN_SQL = """
SELECT m.id, m.client_reference_no, r.log_id
FROM pay_messages m LEFT JOIN screen_results r
  ON m.client_reference_no = r.transaction_ref OR m.id = r.original_message_id"""

UNSCREENED_MESSAGES_SQL = """
SELECT id, client_reference_no, created_date
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_date DESC, client_reference_no DESC NULLS LAST) AS rn
      FROM pay_messages) x
WHERE rn = 1
  AND NOT EXISTS (SELECT 1 FROM screen_results r WHERE r.original_message_id = x.id)
  AND NOT EXISTS (SELECT 1 FROM pay_messages m JOIN screen_results r ON m.client_reference_no = r.transaction_ref
                  WHERE m.id = x.id)"""

ORPHAN_SCREENING_RESULTS_SQL = """
SELECT log_id, transaction_ref, original_message_id, rule_id FROM screen_results r
WHERE NOT EXISTS (SELECT 1 FROM pay_messages m WHERE m.client_reference_no = r.transaction_ref)
  AND NOT EXISTS (SELECT 1 FROM pay_messages m WHERE m.id = r.original_message_id)"""

SCREENING_LATENCY_BY_RULE_SQL = f"""WITH {STORE_ROWS_CTE},
pairs AS (
  SELECT r.rule_id, (epoch_us(r.screened_at) - epoch_us(m.created_date)) / 1000000.0 AS s
  FROM store_rows m JOIN screen_results r
    ON m.client_reference_no = r.transaction_ref OR m.id = r.original_message_id)
SELECT rule_id, count(*) AS pairs, avg(s) AS avg_seconds, max(s) AS max_seconds FROM pairs GROUP BY rule_id"""

MESSAGE_REFERENCE_REUSE_SQL = """
SELECT client_reference_no, count(DISTINCT id) AS ids, min(created_date) AS first_created,
       max(created_date) AS last_created
FROM pay_messages WHERE client_reference_no IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT id) >= 2"""

MESSAGE_VOLUME_BY_CHANNEL_DAY_SQL = f"""WITH {STORE_ROWS_CTE}
SELECT upper(trim(channel)) AS channel, CAST(created_date AS DATE) AS day, count(*) AS messages,
       sum(length(raw_message)) AS bytes
FROM store_rows GROUP BY 1, 2"""

LOAD_MESSAGE_STORE_SQL = f"WITH {STORE_ROWS_CTE} SELECT * FROM store_rows"

DETECTED_NAMES_ON_LISTS_SQL = """
SELECT r.log_id, l.list_name, l.ent_num, l.group_id
FROM screen_results r JOIN list_entries l ON lower(trim(r.detected_name)) = lower(trim(l.spec_name))
WHERE l.d_ind = 'N'"""

SCREENING_HIT_SUMMARY_SQL = """
WITH names AS (SELECT rule_id, rule_name, count(*) AS c FROM screen_results WHERE rule_name IS NOT NULL GROUP BY 1, 2),
best AS (SELECT rule_id, rule_name FROM (
           SELECT *, row_number() OVER (PARTITION BY rule_id ORDER BY c DESC, rule_name) AS rn FROM names)
         WHERE rn = 1)
SELECT s.rule_id, b.rule_name, count(*) AS results,
       count(*) FILTER (WHERE lower(s.hit_result) = 'true') AS true_hits,
       count(*) FILTER (WHERE lower(trim(s.manual_action)) = 'not match') AS not_match,
       count(*) FILTER (WHERE s.manual_action IS NULL) AS unreviewed
FROM screen_results s LEFT JOIN best b USING (rule_id)
GROUP BY s.rule_id, b.rule_name"""

FALSE_HIT_RATE_BY_RULE_SQL = """
SELECT rule_id, CAST(date_trunc('month', screened_at) AS DATE) AS month, count(manual_action) AS reviewed,
       count(*) FILTER (WHERE lower(trim(manual_action)) = 'not match') AS not_match,
       CASE WHEN count(manual_action) > 0
            THEN CAST(count(*) FILTER (WHERE lower(trim(manual_action)) = 'not match') AS DOUBLE) / count(manual_action)
       END AS rate
FROM screen_results GROUP BY 1, 2"""

REVIEWER_BACKLOG_SQL = """
SELECT rule_id, CAST(date_trunc('week', screened_at) AS DATE) AS week, count(*) AS open_results,
       count(*) FILTER (WHERE lower(hit_result) = 'true') AS open_true_hits
FROM screen_results WHERE manual_action IS NULL GROUP BY 1, 2"""

TOP_DETECTED_NAMES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY hits DESC, detected_name) AS INTEGER) AS rank, detected_name, hits
FROM (SELECT trim(detected_name) AS detected_name, count(*) AS hits FROM screen_results
      WHERE detected_name IS NOT NULL GROUP BY 1)
ORDER BY hits DESC, detected_name LIMIT 20"""

LIST_GROUP_STATUS_COUNTS_SQL = """
SELECT list_name, group_id, d_ind, count(*) AS entries, count(DISTINCT rtrim(spec_name)) AS names
FROM list_entries GROUP BY 1, 2, 3"""

LIST_DUPLICATE_KEYS_SQL = """
SELECT list_name, group_id, rtrim(spec_name) AS spec_name, remark, count(*) AS entries,
       count(*) FILTER (WHERE d_ind = 'N') AS active, count(DISTINCT updated_date) AS dates
FROM list_entries WHERE group_id IS NOT NULL AND spec_name IS NOT NULL AND remark IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2"""

LIST_MAX_ID_SQL = "SELECT list_name, max(ent_num) AS max_ent_num FROM list_entries GROUP BY 1"

LIST_EXPORT_ACTIVE_SQL = """
SELECT ent_num, rtrim(spec_name) AS name, remark, updated_date FROM list_entries
WHERE list_name = 'main' AND group_id = 1 AND d_ind = 'N'"""

STREAM_MARKER_MESSAGES_SQL = """
SELECT id, client_reference_no, created_date, channel
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_date DESC, raw_message DESC,
                                   client_reference_no DESC NULLS LAST, channel DESC NULLS LAST) AS rn
      FROM pay_messages
      WHERE contains(raw_message, 'False Hit') OR contains(raw_message, 'false hit')
         OR contains(raw_message, 'Not Match'))
WHERE rn = 1"""

STREAM_MESSAGE_DEDUP_SQL = LOAD_MESSAGE_STORE_SQL

STREAM_HITS_PER_RULE_HOUR_SQL = """
SELECT rule_id, date_trunc('hour', screened_at) AS hour, count(*) AS results,
       count(*) FILTER (WHERE lower(hit_result) = 'true') AS true_hits
FROM screen_results GROUP BY 1, 2"""

STREAM_MESSAGE_SCREENING_JOIN_SQL = f"""WITH {STORE_ROWS_CTE}
SELECT m.id, r.log_id, m.created_date, r.screened_at
FROM store_rows m JOIN screen_results r
  ON m.client_reference_no = r.transaction_ref OR m.id = r.original_message_id
WHERE r.screened_at BETWEEN m.created_date AND m.created_date + INTERVAL 24 HOUR"""

STREAM_FALSE_HIT_ALERTS_SQL = """
SELECT log_id, rule_id, detected_name, screened_at FROM screen_results
WHERE lower(hit_result) = 'true' AND lower(trim(manual_action)) = 'not match'"""

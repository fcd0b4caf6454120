"""DuckDB SQL stating what the feed jobs return, used by the tests as an
independent check.  Each constant is named after the job it describes; the
tables are views under their own names."""

# One row of run settings: the greatest integer mask and the greatest code.
SETTINGS_CTE = """
settings AS (
  SELECT max(CASE WHEN module = 'WL' AND ctrl_key = 'ALT_STR_MASK' THEN try_cast(ctrl_val AS INTEGER) END) AS alt_mask,
         max(CASE WHEN module = 'IDENT' AND ctrl_key = 'OTHER_METHOD' THEN ctrl_val END) AS other_ident_code
  FROM sys_params)"""

FIRST_ADDRESS_CTE = """
addr AS (
  SELECT entity_id, id, address, left(city, 100) AS city, left(country, 100) AS country
  FROM (SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY id) AS rn FROM feed_addresses WHERE deleted = 0)
  WHERE rn = 1)"""

FIRST_IDENT_CTE = """
ident AS (
  SELECT entity_id, id,
         CASE WHEN trim(ident_type) <> '' THEN (SELECT other_ident_code FROM settings) END AS ident_type,
         left(ident_number, 44) AS ident_number
  FROM (SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY id) AS rn FROM feed_idents WHERE deleted = 0)
  WHERE rn = 1)"""

BIRTH_CTE = """
birth_first AS (
  SELECT entity_id, info_year, info_month, info_day
  FROM (SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY id) AS rn
        FROM feed_dates WHERE deleted = 0 AND date_type = 'Date of Birth')
  WHERE rn = 1),
birth_month AS (
  SELECT *, CASE
      WHEN regexp_full_match(info_month, '[0-9]{1,2}') THEN try_cast(info_month AS INTEGER)
      WHEN info_month IN ('Jan', 'January') THEN 1 WHEN info_month IN ('Feb', 'February') THEN 2
      WHEN info_month IN ('Mar', 'March') THEN 3 WHEN info_month IN ('Apr', 'April') THEN 4
      WHEN info_month IN ('May') THEN 5 WHEN info_month IN ('Jun', 'June') THEN 6
      WHEN info_month IN ('Jul', 'July') THEN 7 WHEN info_month IN ('Aug', 'August') THEN 8
      WHEN info_month IN ('Sep', 'September') THEN 9 WHEN info_month IN ('Oct', 'October') THEN 10
      WHEN info_month IN ('Nov', 'November') THEN 11 WHEN info_month IN ('Dec', 'December') THEN 12 END AS m
  FROM birth_first),
birth_parsed AS (
  SELECT *, CASE WHEN regexp_full_match(info_year, '[0-9]{4}') AND regexp_full_match(info_day, '[0-9]{1,2}')
                      AND m BETWEEN 1 AND 12
                 THEN try_strptime(info_year || '-' || lpad(CAST(m AS VARCHAR), 2, '0') || '-' || lpad(info_day, 2, '0'),
                                   '%Y-%m-%d') END AS parsed
  FROM birth_month),
birth AS (
  SELECT entity_id, info_year, info_month, info_day,
         CASE WHEN info_day IS NULL OR info_month IS NULL THEN info_year ELSE strftime(parsed, '%Y%m%d') END AS dob,
         CASE WHEN info_day IS NULL OR info_month IS NULL THEN 'year_only'
              WHEN parsed IS NOT NULL THEN 'full' ELSE 'invalid' END AS kind
  FROM birth_parsed)"""

GENDER_CTE = """
gender AS (
  SELECT entity_id, CASE WHEN bool_or(g = 'F') THEN 'F' WHEN bool_or(g = 'M') THEN 'M' END AS gender
  FROM (SELECT entity_id, CASE rtrim(gender) WHEN 'Male' THEN 'M' WHEN 'Female' THEN 'F' END AS g
        FROM feed_entities WHERE deleted = 0)
  GROUP BY entity_id)"""

MAIN_SNAPSHOT_CTES = f"""{SETTINGS_CTE},{FIRST_ADDRESS_CTE},{FIRST_IDENT_CTE},{BIRTH_CTE},{GENDER_CTE},
sel AS (
  SELECT * FROM feed_names
  WHERE (name_bits & 1) <> 0 AND (strength_bits & (SELECT alt_mask FROM settings)) <> 0),
grp AS (
  SELECT entity_id, rtrim(name) AS name, max(updated_date) AS updated_date
  FROM sel WHERE name IS NOT NULL AND length(rtrim(name)) <= 350
  GROUP BY 1, 2 HAVING max(updated_date) IS NOT NULL),
cand AS (
  SELECT g.entity_id, g.name, g.updated_date, a.address, a.city, a.country, i.ident_type, i.ident_number,
         b.dob, ge.gender
  FROM grp g LEFT JOIN addr a USING (entity_id) LEFT JOIN ident i USING (entity_id)
       LEFT JOIN birth b USING (entity_id) LEFT JOIN gender ge USING (entity_id)),
snapshot AS (SELECT * FROM cand WHERE NOT coalesce(length(rtrim(address)) > 400, false))"""

RUN_SETTINGS_SQL = f"WITH {SETTINGS_CTE} SELECT alt_mask, other_ident_code FROM settings"

BITMASK_NAMES_SQL = f"""WITH {SETTINGS_CTE}
SELECT entity_id, name, alt_num, updated_date FROM feed_names
WHERE (name_bits & 1) <> 0 AND (strength_bits & (SELECT alt_mask FROM settings)) <> 0"""

LATEST_NAME_DATES_SQL = """
SELECT entity_id, rtrim(name) AS name, max(updated_date) AS updated_date, count(*) AS rows
FROM feed_names WHERE name IS NOT NULL GROUP BY 1, 2"""

FIRST_LIVE_ADDRESS_SQL = f"WITH {FIRST_ADDRESS_CTE} SELECT * FROM addr"

FIRST_LIVE_IDENT_SQL = f"WITH {SETTINGS_CTE},{FIRST_IDENT_CTE} SELECT * FROM ident"

ENTITY_BIRTH_DATE_SQL = f"WITH {BIRTH_CTE} SELECT * FROM birth"

ENTITY_GENDER_SQL = f"WITH {GENDER_CTE} SELECT * FROM gender"

MAIN_SNAPSHOT_SQL = f"WITH {MAIN_SNAPSHOT_CTES} SELECT * FROM snapshot"

VALIDATE_MAIN_DETAILS_SQL = f"""WITH {MAIN_SNAPSHOT_CTES}
SELECT entity_id, name, CAST(length(rtrim(address)) AS INTEGER) AS address_length
FROM cand WHERE length(rtrim(address)) > 400"""

STAGE_FEED_NAMES_SQL = """
SELECT entity_id, name, alt_num, updated_date,
       CASE WHEN name IS NULL THEN 'null_name' ELSE 'long_name' END AS reason
FROM feed_names WHERE name IS NULL OR length(rtrim(name)) > 350"""

BIRTH_DATE_QUALITY_COUNTS_SQL = f"""WITH {MAIN_SNAPSHOT_CTES}
SELECT kind, count(*) AS entities FROM birth
WHERE entity_id IN (SELECT entity_id FROM snapshot) GROUP BY kind"""

SNAPSHOT_DETAIL_COMPLETENESS_SQL = f"""WITH {MAIN_SNAPSHOT_CTES}
SELECT count(*) AS names, count(address) AS with_address, count(ident_type) AS with_ident,
       count(dob) AS with_dob, count(gender) AS with_gender
FROM snapshot"""

OWNERSHIP_CATEGORY_LIST = """(
  'OFAC Related - Majority Owned', 'OFAC Related – Control',
  'OFAC - Regional Sanctions Related - Majority Owned', 'OFAC - Regional Sanctions Related - Control',
  'EU Related - Majority Owned', 'EU Related - Control',
  'EU - Regional Sanctions Related - Majority Owned', 'EU - Regional Sanctions Related – Control')"""

OWNED_CTE = f"""
owned AS (
  SELECT entity_id, CAST(count(DISTINCT category) AS INTEGER) AS categories
  FROM feed_categories
  WHERE deleted = 0 AND category IN {OWNERSHIP_CATEGORY_LIST}
    AND entity_id IN (SELECT entity_id FROM feed_entities WHERE person_status <> 'Inactive')
  GROUP BY entity_id)"""

NON_OSN_CTE = """
non_osn AS (
  SELECT n.* FROM feed_names n
  WHERE NOT EXISTS (SELECT 1 FROM feed_alt_names a
                    WHERE a.entity_id = n.entity_id AND a.alt_num = n.alt_num AND a.name_sub_type = 'OSN'))"""

REFERENCE_CTE = """
ref_text AS (
  SELECT entity_id, string_agg(reference, ';' ORDER BY reference) AS txt
  FROM feed_refs WHERE reference IS NOT NULL GROUP BY entity_id),
refstr AS (
  SELECT e.entity_id,
         CASE WHEN length(rtrim(r.txt)) >= 400 THEN 'Visit the Dow Jones for further information' ELSE r.txt END
           AS reference,
         coalesce(length(rtrim(r.txt)) >= 400, false) AS overflow,
         CAST(length(rtrim(r.txt)) AS INTEGER) AS joined_length
  FROM (SELECT DISTINCT entity_id FROM feed_refs) e LEFT JOIN ref_text r USING (entity_id))"""

OWNERSHIP_SNAPSHOT_CTES = f"""{OWNED_CTE},{NON_OSN_CTE},{REFERENCE_CTE},
ogrp AS (
  SELECT entity_id, rtrim(name) AS name, max(updated_date) AS updated_date
  FROM non_osn
  WHERE entity_id IN (SELECT entity_id FROM owned) AND name IS NOT NULL AND length(rtrim(name)) <= 350
  GROUP BY 1, 2 HAVING max(updated_date) IS NOT NULL),
osnap AS (
  SELECT g.entity_id, g.name, g.updated_date, r.reference FROM ogrp g LEFT JOIN refstr r USING (entity_id))"""

OWNED_CONTROLLED_ENTITIES_SQL = f"WITH {OWNED_CTE} SELECT * FROM owned"

NON_OSN_NAMES_SQL = f"WITH {NON_OSN_CTE} SELECT entity_id, name, alt_num, updated_date FROM non_osn"

ENTITY_REFERENCE_STRING_SQL = f"WITH {REFERENCE_CTE} SELECT entity_id, reference, overflow FROM refstr"

REFERENCE_OVERFLOW_ENTITIES_SQL = f"""WITH {REFERENCE_CTE}
SELECT r.entity_id, r.joined_length, c.refs
FROM refstr r JOIN (SELECT entity_id, count(reference) AS refs FROM feed_refs GROUP BY 1) c USING (entity_id)
WHERE r.joined_length >= 400"""

OWNERSHIP_SNAPSHOT_SQL = f"WITH {OWNERSHIP_SNAPSHOT_CTES} SELECT * FROM osnap"

FEED_CATEGORY_ENTITY_COUNTS_SQL = """
SELECT category, count(DISTINCT entity_id) AS entities FROM feed_categories WHERE deleted = 0 GROUP BY 1"""

ALIASES_PER_ENTITY_SQL = """
SELECT entity_id, count(*) AS rows, count(DISTINCT rtrim(name)) AS names, count(DISTINCT alt_num) AS aliases
FROM feed_names GROUP BY 1"""

FEED_ORPHAN_CHILDREN_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS source_table, count(*) AS orphan_rows, count(DISTINCT entity_id) AS orphan_entities
FROM {t} c WHERE NOT EXISTS (SELECT 1 FROM feed_entities e WHERE e.entity_id = c.entity_id)"""
    for t in ("feed_names", "feed_addresses", "feed_idents", "feed_dates", "feed_categories", "feed_alt_names",
              "feed_refs"))

NAMES_ON_BOTH_LISTS_SQL = f"""WITH {MAIN_SNAPSHOT_CTES},{OWNERSHIP_SNAPSHOT_CTES}
SELECT s.entity_id, s.name, s.updated_date AS main_date, o.updated_date AS ownership_date
FROM snapshot s JOIN osnap o USING (entity_id, name)"""

ENTITY_IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE live AS (
  SELECT DISTINCT entity_id, lower(trim(ident_number)) AS num
  FROM feed_idents WHERE deleted = 0 AND ident_number IS NOT NULL),
edges AS (SELECT DISTINCT a.entity_id AS src, b.entity_id AS dst FROM live a JOIN live b USING (num)),
reach(src, dst) AS (
  SELECT src, dst FROM edges
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src)
SELECT src AS entity_id, min(dst) AS cluster_id, count(DISTINCT dst) AS size FROM reach GROUP BY src"""


# Candidates of both lists with the values they would be staged with, names not checked yet.
_STAGED_CTES = f"""{MAIN_SNAPSHOT_CTES},{OWNERSHIP_SNAPSHOT_CTES},
staged AS (
  SELECT 'main' AS list_name, g.*, a.address, a.city, a.country, i.ident_type, i.ident_number, b.dob, ge.gender, b.kind
  FROM (SELECT entity_id, rtrim(name) AS name, max(updated_date) AS updated_date FROM sel GROUP BY 1, 2) g
  LEFT JOIN addr a USING (entity_id) LEFT JOIN ident i USING (entity_id) LEFT JOIN birth b USING (entity_id)
  LEFT JOIN gender ge USING (entity_id)
  UNION ALL
  SELECT 'ownership', g.*, r.reference, NULL, NULL, NULL, NULL, NULL, NULL, NULL
  FROM (SELECT entity_id, rtrim(name) AS name, max(updated_date) AS updated_date
        FROM non_osn WHERE entity_id IN (SELECT entity_id FROM owned) GROUP BY 1, 2) g
  LEFT JOIN refstr r USING (entity_id))"""

_WIDTHS = {"name": 350, "updated_date": 8, "address": 400, "city": 200, "country": 100, "ident_type": 2,
           "ident_number": 44, "dob": 8, "gender": 7}

STAGING_LOAD_REPORT_SQL = f"WITH {_STAGED_CTES}" + " UNION ALL ".join([
    *[f"""
SELECT list_name, entity_id, name, '{c}' AS column_name, 'too_long' AS reason, CAST(length(rtrim({c})) AS INTEGER) AS length
FROM staged WHERE length(rtrim({c})) > {n}""" for c, n in _WIDTHS.items()],
    *[f"""
SELECT list_name, entity_id, name, '{c}', 'missing', NULL FROM staged WHERE {c} IS NULL""" for c in ("name", "updated_date")],
    """
SELECT list_name, entity_id, name, 'dob', 'invalid', NULL FROM staged WHERE kind = 'invalid'"""])

-- One extension per account: merged attributes, plus classifications and risk factors of its last grid element having any.
WITH g_src AS (
  SELECT ref, page_num, pos, '' AS uid, '' AS name, row_json AS v, 'OBJECT' AS t, CAST(NULL AS VARCHAR) AS text
  FROM (SELECT e.*, r.row_json FROM (SELECT page_num, pos,
    COALESCE(NULLIF(CASE WHEN json_type(row_json, '$."Id"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Id"') ELSE '' END, ''), NULLIF(CASE WHEN json_type(row_json, '$."Email"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Email"') ELSE '' END, ''), '') AS "ref"
  FROM (SELECT DISTINCT page_num, pos, row_json FROM account_grid) raw
  WHERE json_valid(row_json) AND json_type(row_json) = 'OBJECT') e JOIN (SELECT DISTINCT page_num, pos, row_json FROM account_grid) r USING (page_num, pos)) WHERE ref <> ''
),
g_l0 AS (SELECT * FROM g_src),
g_l1 AS (
  SELECT s.ref, s.page_num, s.pos, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM g_l0 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY') AND (s.name <> '' OR e.key NOT IN ('Id','Email','Account Name','Display Name','Account Type','UPN','Status','Created','Last Logon','Disabled Time','Data Source Id','Data Source Name','Data Source Platform','Classifications','Is Privileged','Is Global Admin','Global Admin','Is Main Account','Accounts with MFA Not Enabled','Accounts with Password 90+ Days','Accounts with Password 180+ Days','Accounts with Password 365+ Days','Accounts with Password Never Set','Account Password Not Changed Since Public Breach','Accounts not used in 90+ Days','Accounts not used in 180+ Days','Accounts not used in 365+ Days','Accounts with 10+ Failed Login Attempts in 1 Hour','Shared Accounts','Account Group Deviation','Accounts with No Owner','Inactive Owners With Enabled Accounts','Privileged Accounts Not Vaulted','Breached Account(s)'))
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.ref, s.page_num, s.pos, s.uid, e.key ORDER BY e.id DESC) = 1
),
g_l2 AS (
  SELECT s.ref, s.page_num, s.pos, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM g_l1 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.ref, s.page_num, s.pos, s.uid, e.key ORDER BY e.id DESC) = 1
),
g_l3 AS (
  SELECT s.ref, s.page_num, s.pos, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM g_l2 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.ref, s.page_num, s.pos, s.uid, e.key ORDER BY e.id DESC) = 1
),
g_l4 AS (
  SELECT s.ref, s.page_num, s.pos, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM g_l3 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.ref, s.page_num, s.pos, s.uid, e.key ORDER BY e.id DESC) = 1
),
g_l5 AS (
  SELECT s.ref, s.page_num, s.pos, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM g_l4 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.ref, s.page_num, s.pos, s.uid, e.key ORDER BY e.id DESC) = 1
),
g_l6 AS (
  SELECT s.ref, s.page_num, s.pos, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM g_l5 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.ref, s.page_num, s.pos, s.uid, e.key ORDER BY e.id DESC) = 1
),
g_l7 AS (
  SELECT s.ref, s.page_num, s.pos, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM g_l6 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.ref, s.page_num, s.pos, s.uid, e.key ORDER BY e.id DESC) = 1
),
g_l8 AS (
  SELECT s.ref, s.page_num, s.pos, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM g_l7 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.ref, s.page_num, s.pos, s.uid, e.key ORDER BY e.id DESC) = 1
),
g_l9 AS (
  SELECT s.ref, s.page_num, s.pos, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM g_l8 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.ref, s.page_num, s.pos, s.uid, e.key ORDER BY e.id DESC) = 1
),
g_l10 AS (
  SELECT s.ref, s.page_num, s.pos, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM g_l9 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.ref, s.page_num, s.pos, s.uid, e.key ORDER BY e.id DESC) = 1
),
g_raw AS (
  SELECT ref, page_num, pos, name, v, t, text FROM g_l0 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT ref, page_num, pos, name, v, t, text FROM g_l1 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT ref, page_num, pos, name, v, t, text FROM g_l2 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT ref, page_num, pos, name, v, t, text FROM g_l3 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT ref, page_num, pos, name, v, t, text FROM g_l4 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT ref, page_num, pos, name, v, t, text FROM g_l5 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT ref, page_num, pos, name, v, t, text FROM g_l6 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT ref, page_num, pos, name, v, t, text FROM g_l7 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT ref, page_num, pos, name, v, t, text FROM g_l8 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT ref, page_num, pos, name, v, t, text FROM g_l9 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT ref, page_num, pos, name, v, t, text FROM g_l10 WHERE t NOT IN ('OBJECT', 'ARRAY')
),
g_deep AS (SELECT count(*) AS n FROM g_l10 WHERE t IN ('OBJECT', 'ARRAY')),
g_n1 AS (
  SELECT *, CASE WHEN t IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(TRY_CAST(v AS DOUBLE) AS VARCHAR) END AS s
  FROM g_raw
),
g_n2 AS (
  SELECT *, starts_with(s, '-') AS neg, split_part(split_part(ltrim(s, '-'), 'e', 1), '.', 1) AS ip,
    split_part(split_part(ltrim(s, '-'), 'e', 1), '.', 2) AS fp,
    COALESCE(TRY_CAST(NULLIF(split_part(ltrim(s, '-'), 'e', 2), '') AS INTEGER), 0) AS e0
  FROM g_n1
),
g_n3 AS (
  SELECT *, rtrim(ltrim(ip || fp, '0'), '0') AS dg,
    CAST(length(ip) + e0 - (length(ip || fp) - length(ltrim(ip || fp, '0'))) - 1 AS INTEGER) AS ex
  FROM g_n2
),
g_leaves AS (
  SELECT ref, page_num, pos, name, CASE WHEN t = 'TEXT' THEN text WHEN t = 'VARCHAR' THEN json_extract_string(v, '$') WHEN t = 'BOOLEAN' THEN v WHEN t = 'NULL' THEN '' WHEN s IS NOT NULL THEN CASE WHEN s = 'inf' THEN '+Inf' WHEN s = '-inf' THEN '-Inf' WHEN s = 'nan' OR s = '-nan' THEN 'NaN' WHEN dg = '' THEN CASE WHEN neg THEN '-0' ELSE '0' END ELSE (CASE WHEN neg THEN '-' ELSE '' END) || CASE WHEN ex < -4 OR ex >= 6 THEN left(dg, 1) || CASE WHEN length(dg) > 1 THEN '.' || substr(dg, 2) ELSE '' END || 'e' || CASE WHEN ex < 0 THEN '-' ELSE '+' END || lpad(CAST(abs(ex) AS VARCHAR), 2, '0') WHEN ex >= 0 THEN rpad(left(dg, ex + 1), ex + 1, '0') || CASE WHEN length(dg) > ex + 1 THEN '.' || substr(dg, ex + 2) ELSE '' END ELSE '0.' || repeat('0', -ex - 1) || dg END END ELSE v END AS value
  FROM g_n3
),
r_src AS (
  WITH d AS (SELECT * FROM (SELECT DISTINCT ON (seq) * FROM datastore_records WHERE id IS NOT NULL AND id <> '' AND NOT COALESCE(tombstoned, false) AND starts_with(type, 'principal.account') ORDER BY seq))
  SELECT * FROM (
    SELECT seq, id, '' AS uid, 'id' AS name, CAST(NULL AS VARCHAR) AS v, 'TEXT' AS t, id AS text FROM d
    UNION ALL SELECT seq, id, '' AS uid, 'dataSourceId' AS name, CAST(NULL AS VARCHAR) AS v, 'TEXT' AS t, COALESCE(dataSourceId, '') AS text FROM d
    UNION ALL SELECT seq, id, '' AS uid, 'type' AS name, CAST(NULL AS VARCHAR) AS v, 'TEXT' AS t, COALESCE(type, '') AS text FROM d
    UNION ALL SELECT seq, id, '' AS uid, 'tombstoned' AS name, CAST(NULL AS VARCHAR) AS v, 'TEXT' AS t, 'false' AS text FROM d
    UNION ALL SELECT seq, id, '', 'from', NULL, 'TEXT', "from" FROM d WHERE COALESCE("from", '') <> ''
    UNION ALL SELECT seq, id, '', 'to', NULL, 'TEXT', "to" FROM d WHERE COALESCE("to", '') <> ''
    UNION ALL SELECT seq, id, '', 'entity', NULL, 'TEXT', '' FROM d WHERE entity IS NULL OR NOT json_valid(entity)
    UNION ALL SELECT seq, id, 'e', 'entity', entity, json_type(entity), NULL FROM d WHERE json_valid(entity)
  )
),
r_l0 AS (SELECT * FROM r_src),
r_l1 AS (
  SELECT s.seq, s.id, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM r_l0 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.seq, s.id, s.uid, e.key ORDER BY e.id DESC) = 1
),
r_l2 AS (
  SELECT s.seq, s.id, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM r_l1 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.seq, s.id, s.uid, e.key ORDER BY e.id DESC) = 1
),
r_l3 AS (
  SELECT s.seq, s.id, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM r_l2 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.seq, s.id, s.uid, e.key ORDER BY e.id DESC) = 1
),
r_l4 AS (
  SELECT s.seq, s.id, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM r_l3 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.seq, s.id, s.uid, e.key ORDER BY e.id DESC) = 1
),
r_l5 AS (
  SELECT s.seq, s.id, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM r_l4 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.seq, s.id, s.uid, e.key ORDER BY e.id DESC) = 1
),
r_l6 AS (
  SELECT s.seq, s.id, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM r_l5 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.seq, s.id, s.uid, e.key ORDER BY e.id DESC) = 1
),
r_l7 AS (
  SELECT s.seq, s.id, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM r_l6 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.seq, s.id, s.uid, e.key ORDER BY e.id DESC) = 1
),
r_l8 AS (
  SELECT s.seq, s.id, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM r_l7 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.seq, s.id, s.uid, e.key ORDER BY e.id DESC) = 1
),
r_l9 AS (
  SELECT s.seq, s.id, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM r_l8 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.seq, s.id, s.uid, e.key ORDER BY e.id DESC) = 1
),
r_l10 AS (
  SELECT s.seq, s.id, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM r_l9 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.seq, s.id, s.uid, e.key ORDER BY e.id DESC) = 1
),
r_raw AS (
  SELECT seq, id, name, v, t, text FROM r_l0 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT seq, id, name, v, t, text FROM r_l1 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT seq, id, name, v, t, text FROM r_l2 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT seq, id, name, v, t, text FROM r_l3 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT seq, id, name, v, t, text FROM r_l4 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT seq, id, name, v, t, text FROM r_l5 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT seq, id, name, v, t, text FROM r_l6 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT seq, id, name, v, t, text FROM r_l7 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT seq, id, name, v, t, text FROM r_l8 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT seq, id, name, v, t, text FROM r_l9 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT seq, id, name, v, t, text FROM r_l10 WHERE t NOT IN ('OBJECT', 'ARRAY')
),
r_deep AS (SELECT count(*) AS n FROM r_l10 WHERE t IN ('OBJECT', 'ARRAY')),
r_n1 AS (
  SELECT *, CASE WHEN t IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(TRY_CAST(v AS DOUBLE) AS VARCHAR) END AS s
  FROM r_raw
),
r_n2 AS (
  SELECT *, starts_with(s, '-') AS neg, split_part(split_part(ltrim(s, '-'), 'e', 1), '.', 1) AS ip,
    split_part(split_part(ltrim(s, '-'), 'e', 1), '.', 2) AS fp,
    COALESCE(TRY_CAST(NULLIF(split_part(ltrim(s, '-'), 'e', 2), '') AS INTEGER), 0) AS e0
  FROM r_n1
),
r_n3 AS (
  SELECT *, rtrim(ltrim(ip || fp, '0'), '0') AS dg,
    CAST(length(ip) + e0 - (length(ip || fp) - length(ltrim(ip || fp, '0'))) - 1 AS INTEGER) AS ex
  FROM r_n2
),
r_leaves AS (
  SELECT seq, id, name, CASE WHEN t = 'TEXT' THEN text WHEN t = 'VARCHAR' THEN json_extract_string(v, '$') WHEN t = 'BOOLEAN' THEN v WHEN t = 'NULL' THEN '' WHEN s IS NOT NULL THEN CASE WHEN s = 'inf' THEN '+Inf' WHEN s = '-inf' THEN '-Inf' WHEN s = 'nan' OR s = '-nan' THEN 'NaN' WHEN dg = '' THEN CASE WHEN neg THEN '-0' ELSE '0' END ELSE (CASE WHEN neg THEN '-' ELSE '' END) || CASE WHEN ex < -4 OR ex >= 6 THEN left(dg, 1) || CASE WHEN length(dg) > 1 THEN '.' || substr(dg, 2) ELSE '' END || 'e' || CASE WHEN ex < 0 THEN '-' ELSE '+' END || lpad(CAST(abs(ex) AS VARCHAR), 2, '0') WHEN ex >= 0 THEN rpad(left(dg, ex + 1), ex + 1, '0') || CASE WHEN length(dg) > ex + 1 THEN '.' || substr(dg, ex + 2) ELSE '' END ELSE '0.' || repeat('0', -ex - 1) || dg END END ELSE v END AS value
  FROM r_n3
),
w AS (
  SELECT ref, (1, page_num, pos) AS o, name, value FROM g_leaves WHERE value <> ''
  UNION ALL SELECT id, (2, seq, 0), name, value FROM r_leaves
),
merged AS (SELECT ref, name, min(o) AS first_at, arg_max(value, (o, value)) AS value FROM w GROUP BY ref, name),
touch AS (
  SELECT ref FROM (SELECT page_num, pos,
    COALESCE(NULLIF(CASE WHEN json_type(row_json, '$."Id"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Id"') ELSE '' END, ''), NULLIF(CASE WHEN json_type(row_json, '$."Email"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Email"') ELSE '' END, ''), '') AS "ref"
  FROM (SELECT page_num, pos, row_json FROM account_grid) raw
  WHERE json_valid(row_json) AND json_type(row_json) = 'OBJECT') WHERE ref <> ''
  UNION SELECT id FROM datastore_records WHERE starts_with(type, 'principal.account') AND id <> '' AND NOT COALESCE(tombstoned, false)
),
ents AS (SELECT ref, list({'ref': name, 'name': name, 'value': value} ORDER BY first_at, name) AS attributes FROM merged GROUP BY ref),
ce AS (WITH el AS (SELECT * FROM (SELECT page_num, pos,
    COALESCE(NULLIF(CASE WHEN json_type(row_json, '$."Id"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Id"') ELSE '' END, ''), NULLIF(CASE WHEN json_type(row_json, '$."Email"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Email"') ELSE '' END, ''), '') AS "ref",
    CASE WHEN json_type(row_json, '$."Classifications"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Classifications"') ELSE '' END AS "Classifications",
    CASE WHEN json_type(row_json, '$."Is Privileged"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Is Privileged"') ELSE '' END AS "Is Privileged",
    CASE WHEN json_type(row_json, '$."Is Global Admin"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Is Global Admin"') ELSE '' END AS "Is Global Admin",
    CASE WHEN json_type(row_json, '$."Global Admin"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Global Admin"') ELSE '' END AS "Global Admin",
    CASE WHEN json_type(row_json, '$."Is Main Account"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Is Main Account"') ELSE '' END AS "Is Main Account"
  FROM (SELECT DISTINCT page_num, pos, row_json FROM account_grid) raw
  WHERE json_valid(row_json) AND json_type(row_json) = 'OBJECT') WHERE ref <> ''),
tags AS (
  SELECT page_num, pos, ref, t.i, t.tag FROM el,
    LATERAL (SELECT ordinality AS i, regexp_replace(x, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS tag FROM unnest(string_split_regex("Classifications", '[;,]')) WITH ORDINALITY AS u(x, ordinality)) t
), kept AS (
  SELECT page_num, pos, ref, i, regexp_replace(regexp_replace(lower(regexp_replace(tag, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '[^a-z0-9]+', '-', 'g'), '^-+|-+$', '', 'g') AS cref, tag AS name FROM tags WHERE tag <> '' AND regexp_replace(regexp_replace(lower(regexp_replace(tag, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '[^a-z0-9]+', '-', 'g'), '^-+|-+$', '', 'g') <> ''
), flags AS (
  SELECT page_num, pos, ref, 1000000 + 1 AS i, 'privileged' AS cref, 'Privileged' AS name FROM el WHERE (lower(regexp_replace("Is Privileged", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) NOT IN ('','false','0','no','n'))
  UNION ALL SELECT page_num, pos, ref, 1000000 + 2, 'global-admin', 'Global Admin' FROM el WHERE (lower(regexp_replace(COALESCE(NULLIF("Is Global Admin", ''), "Global Admin"), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) NOT IN ('','false','0','no','n'))
  UNION ALL SELECT page_num, pos, ref, 1000000 + 3, 'main-account', 'Main Account' FROM el WHERE (lower(regexp_replace("Is Main Account", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) NOT IN ('','false','0','no','n'))
), allr AS (SELECT * FROM kept UNION ALL SELECT * FROM flags)
SELECT page_num, pos, ref AS account_ref, CAST(row_number() OVER (PARTITION BY page_num, pos ORDER BY i) - 1 AS INTEGER) AS item,
       cref AS classification_ref, name, 1.0::DOUBLE AS confidence
FROM allr
),
cl AS (SELECT account_ref, page_num, pos, list({'ref': classification_ref, 'name': name, 'confidence': confidence} ORDER BY item) AS l FROM ce GROUP BY ALL),
cls AS (SELECT account_ref AS ref, arg_max(l, (page_num, pos)) AS l FROM cl GROUP BY 1),
re AS (WITH el AS (SELECT * FROM (SELECT page_num, pos,
    COALESCE(NULLIF(CASE WHEN json_type(row_json, '$."Id"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Id"') ELSE '' END, ''), NULLIF(CASE WHEN json_type(row_json, '$."Email"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Email"') ELSE '' END, ''), '') AS "ref",
    CASE WHEN json_type(row_json, '$."Accounts with MFA Not Enabled"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Accounts with MFA Not Enabled"') ELSE '' END AS "Accounts with MFA Not Enabled",
    CASE WHEN json_type(row_json, '$."Accounts with Password 90+ Days"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Accounts with Password 90+ Days"') ELSE '' END AS "Accounts with Password 90+ Days",
    CASE WHEN json_type(row_json, '$."Accounts with Password 180+ Days"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Accounts with Password 180+ Days"') ELSE '' END AS "Accounts with Password 180+ Days",
    CASE WHEN json_type(row_json, '$."Accounts with Password 365+ Days"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Accounts with Password 365+ Days"') ELSE '' END AS "Accounts with Password 365+ Days",
    CASE WHEN json_type(row_json, '$."Accounts with Password Never Set"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Accounts with Password Never Set"') ELSE '' END AS "Accounts with Password Never Set",
    CASE WHEN json_type(row_json, '$."Account Password Not Changed Since Public Breach"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Account Password Not Changed Since Public Breach"') ELSE '' END AS "Account Password Not Changed Since Public Breach",
    CASE WHEN json_type(row_json, '$."Accounts not used in 90+ Days"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Accounts not used in 90+ Days"') ELSE '' END AS "Accounts not used in 90+ Days",
    CASE WHEN json_type(row_json, '$."Accounts not used in 180+ Days"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Accounts not used in 180+ Days"') ELSE '' END AS "Accounts not used in 180+ Days",
    CASE WHEN json_type(row_json, '$."Accounts not used in 365+ Days"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Accounts not used in 365+ Days"') ELSE '' END AS "Accounts not used in 365+ Days",
    CASE WHEN json_type(row_json, '$."Accounts with 10+ Failed Login Attempts in 1 Hour"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Accounts with 10+ Failed Login Attempts in 1 Hour"') ELSE '' END AS "Accounts with 10+ Failed Login Attempts in 1 Hour",
    CASE WHEN json_type(row_json, '$."Shared Accounts"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Shared Accounts"') ELSE '' END AS "Shared Accounts",
    CASE WHEN json_type(row_json, '$."Account Group Deviation"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Account Group Deviation"') ELSE '' END AS "Account Group Deviation",
    CASE WHEN json_type(row_json, '$."Accounts with No Owner"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Accounts with No Owner"') ELSE '' END AS "Accounts with No Owner",
    CASE WHEN json_type(row_json, '$."Inactive Owners With Enabled Accounts"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Inactive Owners With Enabled Accounts"') ELSE '' END AS "Inactive Owners With Enabled Accounts",
    CASE WHEN json_type(row_json, '$."Privileged Accounts Not Vaulted"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Privileged Accounts Not Vaulted"') ELSE '' END AS "Privileged Accounts Not Vaulted",
    CASE WHEN json_type(row_json, '$."Breached Account(s)"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Breached Account(s)"') ELSE '' END AS "Breached Account(s)"
  FROM (SELECT DISTINCT page_num, pos, row_json FROM account_grid) raw
  WHERE json_valid(row_json) AND json_type(row_json) = 'OBJECT') WHERE ref <> '')
SELECT page_num, pos, ref AS account_ref, CAST(item AS INTEGER) AS item, risk_ref, name, category, weight, 1.0::DOUBLE AS confidence
FROM (
  SELECT page_num, pos, ref, 0 AS item, 'mfa-not-enabled' AS risk_ref, 'MFA Not Enabled' AS name, 'Password & Security' AS category, CASE WHEN regexp_full_match(regexp_replace("Accounts with MFA Not Enabled", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND COALESCE(isfinite(TRY_CAST(regexp_replace("Accounts with MFA Not Enabled", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)), false) THEN TRY_CAST(regexp_replace("Accounts with MFA Not Enabled", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END AS weight FROM el WHERE "Accounts with MFA Not Enabled" <> ''
  UNION ALL SELECT page_num, pos, ref, 1 AS item, 'password-age-90' AS risk_ref, 'Password Age 90+ Days' AS name, 'Password & Security' AS category, CASE WHEN regexp_full_match(regexp_replace("Accounts with Password 90+ Days", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND COALESCE(isfinite(TRY_CAST(regexp_replace("Accounts with Password 90+ Days", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)), false) THEN TRY_CAST(regexp_replace("Accounts with Password 90+ Days", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END AS weight FROM el WHERE "Accounts with Password 90+ Days" <> ''
  UNION ALL SELECT page_num, pos, ref, 2 AS item, 'password-age-180' AS risk_ref, 'Password Age 180+ Days' AS name, 'Password & Security' AS category, CASE WHEN regexp_full_match(regexp_replace("Accounts with Password 180+ Days", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND COALESCE(isfinite(TRY_CAST(regexp_replace("Accounts with Password 180+ Days", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)), false) THEN TRY_CAST(regexp_replace("Accounts with Password 180+ Days", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END AS weight FROM el WHERE "Accounts with Password 180+ Days" <> ''
  UNION ALL SELECT page_num, pos, ref, 3 AS item, 'password-age-365' AS risk_ref, 'Password Age 365+ Days' AS name, 'Password & Security' AS category, CASE WHEN regexp_full_match(regexp_replace("Accounts with Password 365+ Days", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND COALESCE(isfinite(TRY_CAST(regexp_replace("Accounts with Password 365+ Days", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)), false) THEN TRY_CAST(regexp_replace("Accounts with Password 365+ Days", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END AS weight FROM el WHERE "Accounts with Password 365+ Days" <> ''
  UNION ALL SELECT page_num, pos, ref, 4 AS item, 'password-never-set' AS risk_ref, 'Password Never Set' AS name, 'Password & Security' AS category, CASE WHEN regexp_full_match(regexp_replace("Accounts with Password Never Set", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND COALESCE(isfinite(TRY_CAST(regexp_replace("Accounts with Password Never Set", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)), false) THEN TRY_CAST(regexp_replace("Accounts with Password Never Set", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END AS weight FROM el WHERE "Accounts with Password Never Set" <> ''
  UNION ALL SELECT page_num, pos, ref, 5 AS item, 'password-not-changed-since-breach' AS risk_ref, 'Password Not Changed Since Public Breach' AS name, 'Password & Security' AS category, CASE WHEN regexp_full_match(regexp_replace("Account Password Not Changed Since Public Breach", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND COALESCE(isfinite(TRY_CAST(regexp_replace("Account Password Not Changed Since Public Breach", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)), false) THEN TRY_CAST(regexp_replace("Account Password Not Changed Since Public Breach", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END AS weight FROM el WHERE "Account Password Not Changed Since Public Breach" <> ''
  UNION ALL SELECT page_num, pos, ref, 6 AS item, 'stale-90' AS risk_ref, 'Not Used in 90+ Days' AS name, 'Account Activity' AS category, CASE WHEN regexp_full_match(regexp_replace("Accounts not used in 90+ Days", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND COALESCE(isfinite(TRY_CAST(regexp_replace("Accounts not used in 90+ Days", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)), false) THEN TRY_CAST(regexp_replace("Accounts not used in 90+ Days", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END AS weight FROM el WHERE "Accounts not used in 90+ Days" <> ''
  UNION ALL SELECT page_num, pos, ref, 7 AS item, 'stale-180' AS risk_ref, 'Not Used in 180+ Days' AS name, 'Account Activity' AS category, CASE WHEN regexp_full_match(regexp_replace("Accounts not used in 180+ Days", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND COALESCE(isfinite(TRY_CAST(regexp_replace("Accounts not used in 180+ Days", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)), false) THEN TRY_CAST(regexp_replace("Accounts not used in 180+ Days", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END AS weight FROM el WHERE "Accounts not used in 180+ Days" <> ''
  UNION ALL SELECT page_num, pos, ref, 8 AS item, 'stale-365' AS risk_ref, 'Not Used in 365+ Days' AS name, 'Account Activity' AS category, CASE WHEN regexp_full_match(regexp_replace("Accounts not used in 365+ Days", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND COALESCE(isfinite(TRY_CAST(regexp_replace("Accounts not used in 365+ Days", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)), false) THEN TRY_CAST(regexp_replace("Accounts not used in 365+ Days", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END AS weight FROM el WHERE "Accounts not used in 365+ Days" <> ''
  UNION ALL SELECT page_num, pos, ref, 9 AS item, 'failed-logins' AS risk_ref, '10+ Failed Login Attempts in 1 Hour' AS name, 'Account Activity' AS category, CASE WHEN regexp_full_match(regexp_replace("Accounts with 10+ Failed Login Attempts in 1 Hour", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND COALESCE(isfinite(TRY_CAST(regexp_replace("Accounts with 10+ Failed Login Attempts in 1 Hour", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)), false) THEN TRY_CAST(regexp_replace("Accounts with 10+ Failed Login Attempts in 1 Hour", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END AS weight FROM el WHERE "Accounts with 10+ Failed Login Attempts in 1 Hour" <> ''
  UNION ALL SELECT page_num, pos, ref, 10 AS item, 'shared-account' AS risk_ref, 'Shared Account' AS name, 'Account Statistics' AS category, CASE WHEN regexp_full_match(regexp_replace("Shared Accounts", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND COALESCE(isfinite(TRY_CAST(regexp_replace("Shared Accounts", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)), false) THEN TRY_CAST(regexp_replace("Shared Accounts", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END AS weight FROM el WHERE "Shared Accounts" <> ''
  UNION ALL SELECT page_num, pos, ref, 11 AS item, 'group-deviation' AS risk_ref, 'Account Group Deviation' AS name, 'Group Membership' AS category, CASE WHEN regexp_full_match(regexp_replace("Account Group Deviation", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND COALESCE(isfinite(TRY_CAST(regexp_replace("Account Group Deviation", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)), false) THEN TRY_CAST(regexp_replace("Account Group Deviation", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END AS weight FROM el WHERE "Account Group Deviation" <> ''
  UNION ALL SELECT page_num, pos, ref, 12 AS item, 'no-owner' AS risk_ref, 'No Owner' AS name, 'Owner Mapping' AS category, CASE WHEN regexp_full_match(regexp_replace("Accounts with No Owner", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND COALESCE(isfinite(TRY_CAST(regexp_replace("Accounts with No Owner", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)), false) THEN TRY_CAST(regexp_replace("Accounts with No Owner", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END AS weight FROM el WHERE "Accounts with No Owner" <> ''
  UNION ALL SELECT page_num, pos, ref, 13 AS item, 'inactive-owner-enabled' AS risk_ref, 'Inactive Owner With Enabled Account' AS name, 'Owner Mapping' AS category, CASE WHEN regexp_full_match(regexp_replace("Inactive Owners With Enabled Accounts", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND COALESCE(isfinite(TRY_CAST(regexp_replace("Inactive Owners With Enabled Accounts", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)), false) THEN TRY_CAST(regexp_replace("Inactive Owners With Enabled Accounts", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END AS weight FROM el WHERE "Inactive Owners With Enabled Accounts" <> ''
  UNION ALL SELECT page_num, pos, ref, 14 AS item, 'privileged-not-vaulted' AS risk_ref, 'Privileged Account Not Vaulted' AS name, 'Privilege' AS category, CASE WHEN regexp_full_match(regexp_replace("Privileged Accounts Not Vaulted", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND COALESCE(isfinite(TRY_CAST(regexp_replace("Privileged Accounts Not Vaulted", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)), false) THEN TRY_CAST(regexp_replace("Privileged Accounts Not Vaulted", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END AS weight FROM el WHERE "Privileged Accounts Not Vaulted" <> ''
  UNION ALL SELECT page_num, pos, ref, 15 AS item, 'breached-account' AS risk_ref, 'Breached Account' AS name, 'Breach Data' AS category, CASE WHEN regexp_full_match(regexp_replace("Breached Account(s)", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND COALESCE(isfinite(TRY_CAST(regexp_replace("Breached Account(s)", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)), false) THEN TRY_CAST(regexp_replace("Breached Account(s)", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END AS weight FROM el WHERE "Breached Account(s)" <> ''
) r
),
rl AS (SELECT account_ref, page_num, pos, list({'ref': risk_ref, 'name': name, 'category': category, 'weight': weight, 'confidence': confidence} ORDER BY item) AS l FROM re GROUP BY ALL),
risk AS (SELECT account_ref AS ref, arg_max(l, (page_num, pos)) AS l FROM rl GROUP BY 1)
SELECT * FROM (SELECT t.ref AS account_ref, COALESCE(e.attributes, []) AS attributes, cls.l AS classifications, risk.l AS risk_factors FROM touch t LEFT JOIN ents e USING (ref) LEFT JOIN cls USING (ref) LEFT JOIN risk USING (ref)) WHERE (SELECT error('value nested too deep') WHERE (SELECT n FROM g_deep) + (SELECT n FROM r_deep) > 0) IS NULL

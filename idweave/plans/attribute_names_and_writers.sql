-- Distinct attribute names of the account, group and person extensions, with the sorted pipelines writing each.
WITH ga_src AS (
  SELECT ref, page_num, pos, '' AS uid, '' AS name, row_json AS v, 'OBJECT' AS t, CAST(NULL AS VARCHAR) AS text
  FROM (SELECT e.*, r.row_json FROM (SELECT page_num, pos,
    COALESCE(NULLIF(CASE WHEN json_type(row_json, '$."Id"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Id"') ELSE '' END, ''), NULLIF(CASE WHEN json_type(row_json, '$."Email"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Email"') ELSE '' END, ''), '') AS "ref"
  FROM (SELECT DISTINCT page_num, pos, row_json FROM account_grid) raw
  WHERE json_valid(row_json) AND json_type(row_json) = 'OBJECT') e JOIN (SELECT DISTINCT page_num, pos, row_json FROM account_grid) r USING (page_num, pos)) WHERE ref <> ''
),
ga_l0 AS (SELECT * FROM ga_src),
ga_l1 AS (
  SELECT s.ref, s.page_num, s.pos, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM ga_l0 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY') AND (s.name <> '' OR e.key NOT IN ('Id','Email','Account Name','Display Name','Account Type','UPN','Status','Created','Last Logon','Disabled Time','Data Source Id','Data Source Name','Data Source Platform','Classifications','Is Privileged','Is Global Admin','Global Admin','Is Main Account','Accounts with MFA Not Enabled','Accounts with Password 90+ Days','Accounts with Password 180+ Days','Accounts with Password 365+ Days','Accounts with Password Never Set','Account Password Not Changed Since Public Breach','Accounts not used in 90+ Days','Accounts not used in 180+ Days','Accounts not used in 365+ Days','Accounts with 10+ Failed Login Attempts in 1 Hour','Shared Accounts','Account Group Deviation','Accounts with No Owner','Inactive Owners With Enabled Accounts','Privileged Accounts Not Vaulted','Breached Account(s)'))
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.ref, s.page_num, s.pos, s.uid, e.key ORDER BY e.id DESC) = 1
),
ga_l2 AS (
  SELECT s.ref, s.page_num, s.pos, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM ga_l1 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.ref, s.page_num, s.pos, s.uid, e.key ORDER BY e.id DESC) = 1
),
ga_l3 AS (
  SELECT s.ref, s.page_num, s.pos, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM ga_l2 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.ref, s.page_num, s.pos, s.uid, e.key ORDER BY e.id DESC) = 1
),
ga_l4 AS (
  SELECT s.ref, s.page_num, s.pos, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM ga_l3 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.ref, s.page_num, s.pos, s.uid, e.key ORDER BY e.id DESC) = 1
),
ga_l5 AS (
  SELECT s.ref, s.page_num, s.pos, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM ga_l4 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.ref, s.page_num, s.pos, s.uid, e.key ORDER BY e.id DESC) = 1
),
ga_l6 AS (
  SELECT s.ref, s.page_num, s.pos, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM ga_l5 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.ref, s.page_num, s.pos, s.uid, e.key ORDER BY e.id DESC) = 1
),
ga_l7 AS (
  SELECT s.ref, s.page_num, s.pos, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM ga_l6 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.ref, s.page_num, s.pos, s.uid, e.key ORDER BY e.id DESC) = 1
),
ga_l8 AS (
  SELECT s.ref, s.page_num, s.pos, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM ga_l7 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.ref, s.page_num, s.pos, s.uid, e.key ORDER BY e.id DESC) = 1
),
ga_l9 AS (
  SELECT s.ref, s.page_num, s.pos, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM ga_l8 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.ref, s.page_num, s.pos, s.uid, e.key ORDER BY e.id DESC) = 1
),
ga_l10 AS (
  SELECT s.ref, s.page_num, s.pos, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM ga_l9 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.ref, s.page_num, s.pos, s.uid, e.key ORDER BY e.id DESC) = 1
),
ga_raw AS (
  SELECT ref, page_num, pos, name, v, t, text FROM ga_l0 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT ref, page_num, pos, name, v, t, text FROM ga_l1 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT ref, page_num, pos, name, v, t, text FROM ga_l2 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT ref, page_num, pos, name, v, t, text FROM ga_l3 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT ref, page_num, pos, name, v, t, text FROM ga_l4 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT ref, page_num, pos, name, v, t, text FROM ga_l5 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT ref, page_num, pos, name, v, t, text FROM ga_l6 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT ref, page_num, pos, name, v, t, text FROM ga_l7 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT ref, page_num, pos, name, v, t, text FROM ga_l8 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT ref, page_num, pos, name, v, t, text FROM ga_l9 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT ref, page_num, pos, name, v, t, text FROM ga_l10 WHERE t NOT IN ('OBJECT', 'ARRAY')
),
ga_deep AS (SELECT count(*) AS n FROM ga_l10 WHERE t IN ('OBJECT', 'ARRAY')),
ga_n1 AS (
  SELECT *, CASE WHEN t IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(TRY_CAST(v AS DOUBLE) AS VARCHAR) END AS s
  FROM ga_raw
),
ga_n2 AS (
  SELECT *, starts_with(s, '-') AS neg, split_part(split_part(ltrim(s, '-'), 'e', 1), '.', 1) AS ip,
    split_part(split_part(ltrim(s, '-'), 'e', 1), '.', 2) AS fp,
    COALESCE(TRY_CAST(NULLIF(split_part(ltrim(s, '-'), 'e', 2), '') AS INTEGER), 0) AS e0
  FROM ga_n1
),
ga_n3 AS (
  SELECT *, rtrim(ltrim(ip || fp, '0'), '0') AS dg,
    CAST(length(ip) + e0 - (length(ip || fp) - length(ltrim(ip || fp, '0'))) - 1 AS INTEGER) AS ex
  FROM ga_n2
),
ga_leaves AS (
  SELECT ref, page_num, pos, name, CASE WHEN t = 'TEXT' THEN text WHEN t = 'VARCHAR' THEN json_extract_string(v, '$') WHEN t = 'BOOLEAN' THEN v WHEN t = 'NULL' THEN '' WHEN s IS NOT NULL THEN CASE WHEN s = 'inf' THEN '+Inf' WHEN s = '-inf' THEN '-Inf' WHEN s = 'nan' OR s = '-nan' THEN 'NaN' WHEN dg = '' THEN CASE WHEN neg THEN '-0' ELSE '0' END ELSE (CASE WHEN neg THEN '-' ELSE '' END) || CASE WHEN ex < -4 OR ex >= 6 THEN left(dg, 1) || CASE WHEN length(dg) > 1 THEN '.' || substr(dg, 2) ELSE '' END || 'e' || CASE WHEN ex < 0 THEN '-' ELSE '+' END || lpad(CAST(abs(ex) AS VARCHAR), 2, '0') WHEN ex >= 0 THEN rpad(left(dg, ex + 1), ex + 1, '0') || CASE WHEN length(dg) > ex + 1 THEN '.' || substr(dg, ex + 2) ELSE '' END ELSE '0.' || repeat('0', -ex - 1) || dg END END ELSE v END AS value
  FROM ga_n3
),
ra_src AS (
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
ra_l0 AS (SELECT * FROM ra_src),
ra_l1 AS (
  SELECT s.seq, s.id, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM ra_l0 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.seq, s.id, s.uid, e.key ORDER BY e.id DESC) = 1
),
ra_l2 AS (
  SELECT s.seq, s.id, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM ra_l1 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.seq, s.id, s.uid, e.key ORDER BY e.id DESC) = 1
),
ra_l3 AS (
  SELECT s.seq, s.id, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM ra_l2 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.seq, s.id, s.uid, e.key ORDER BY e.id DESC) = 1
),
ra_l4 AS (
  SELECT s.seq, s.id, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM ra_l3 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.seq, s.id, s.uid, e.key ORDER BY e.id DESC) = 1
),
ra_l5 AS (
  SELECT s.seq, s.id, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM ra_l4 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.seq, s.id, s.uid, e.key ORDER BY e.id DESC) = 1
),
ra_l6 AS (
  SELECT s.seq, s.id, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM ra_l5 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.seq, s.id, s.uid, e.key ORDER BY e.id DESC) = 1
),
ra_l7 AS (
  SELECT s.seq, s.id, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM ra_l6 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.seq, s.id, s.uid, e.key ORDER BY e.id DESC) = 1
),
ra_l8 AS (
  SELECT s.seq, s.id, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM ra_l7 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.seq, s.id, s.uid, e.key ORDER BY e.id DESC) = 1
),
ra_l9 AS (
  SELECT s.seq, s.id, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM ra_l8 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.seq, s.id, s.uid, e.key ORDER BY e.id DESC) = 1
),
ra_l10 AS (
  SELECT s.seq, s.id, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM ra_l9 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.seq, s.id, s.uid, e.key ORDER BY e.id DESC) = 1
),
ra_raw AS (
  SELECT seq, id, name, v, t, text FROM ra_l0 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT seq, id, name, v, t, text FROM ra_l1 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT seq, id, name, v, t, text FROM ra_l2 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT seq, id, name, v, t, text FROM ra_l3 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT seq, id, name, v, t, text FROM ra_l4 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT seq, id, name, v, t, text FROM ra_l5 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT seq, id, name, v, t, text FROM ra_l6 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT seq, id, name, v, t, text FROM ra_l7 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT seq, id, name, v, t, text FROM ra_l8 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT seq, id, name, v, t, text FROM ra_l9 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT seq, id, name, v, t, text FROM ra_l10 WHERE t NOT IN ('OBJECT', 'ARRAY')
),
ra_deep AS (SELECT count(*) AS n FROM ra_l10 WHERE t IN ('OBJECT', 'ARRAY')),
ra_n1 AS (
  SELECT *, CASE WHEN t IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(TRY_CAST(v AS DOUBLE) AS VARCHAR) END AS s
  FROM ra_raw
),
ra_n2 AS (
  SELECT *, starts_with(s, '-') AS neg, split_part(split_part(ltrim(s, '-'), 'e', 1), '.', 1) AS ip,
    split_part(split_part(ltrim(s, '-'), 'e', 1), '.', 2) AS fp,
    COALESCE(TRY_CAST(NULLIF(split_part(ltrim(s, '-'), 'e', 2), '') AS INTEGER), 0) AS e0
  FROM ra_n1
),
ra_n3 AS (
  SELECT *, rtrim(ltrim(ip || fp, '0'), '0') AS dg,
    CAST(length(ip) + e0 - (length(ip || fp) - length(ltrim(ip || fp, '0'))) - 1 AS INTEGER) AS ex
  FROM ra_n2
),
ra_leaves AS (
  SELECT seq, id, name, CASE WHEN t = 'TEXT' THEN text WHEN t = 'VARCHAR' THEN json_extract_string(v, '$') WHEN t = 'BOOLEAN' THEN v WHEN t = 'NULL' THEN '' WHEN s IS NOT NULL THEN CASE WHEN s = 'inf' THEN '+Inf' WHEN s = '-inf' THEN '-Inf' WHEN s = 'nan' OR s = '-nan' THEN 'NaN' WHEN dg = '' THEN CASE WHEN neg THEN '-0' ELSE '0' END ELSE (CASE WHEN neg THEN '-' ELSE '' END) || CASE WHEN ex < -4 OR ex >= 6 THEN left(dg, 1) || CASE WHEN length(dg) > 1 THEN '.' || substr(dg, 2) ELSE '' END || 'e' || CASE WHEN ex < 0 THEN '-' ELSE '+' END || lpad(CAST(abs(ex) AS VARCHAR), 2, '0') WHEN ex >= 0 THEN rpad(left(dg, ex + 1), ex + 1, '0') || CASE WHEN length(dg) > ex + 1 THEN '.' || substr(dg, ex + 2) ELSE '' END ELSE '0.' || repeat('0', -ex - 1) || dg END END ELSE v END AS value
  FROM ra_n3
),
gg_src AS (
  SELECT ref, page_num, pos, '' AS uid, '' AS name, row_json AS v, 'OBJECT' AS t, CAST(NULL AS VARCHAR) AS text
  FROM (SELECT e.*, r.row_json FROM (SELECT page_num, pos,
    COALESCE(NULLIF(CASE WHEN json_type(row_json, '$."Group Id"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Group Id"') ELSE '' END, ''), NULLIF(CASE WHEN json_type(row_json, '$."Id"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Id"') ELSE '' END, ''), NULLIF(CASE WHEN json_type(row_json, '$."Group Name"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Group Name"') ELSE '' END, ''), '') AS "ref"
  FROM (SELECT DISTINCT page_num, pos, row_json FROM group_grid) raw
  WHERE json_valid(row_json) AND json_type(row_json) = 'OBJECT') e JOIN (SELECT DISTINCT page_num, pos, row_json FROM group_grid) r USING (page_num, pos)) WHERE ref <> ''
),
gg_l0 AS (SELECT * FROM gg_src),
gg_l1 AS (
  SELECT s.ref, s.page_num, s.pos, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM gg_l0 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY') AND (s.name <> '' OR e.key NOT IN ('Group Id','Id','Group Name','Description','Data Source Name','Data Source Platform'))
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.ref, s.page_num, s.pos, s.uid, e.key ORDER BY e.id DESC) = 1
),
gg_l2 AS (
  SELECT s.ref, s.page_num, s.pos, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM gg_l1 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.ref, s.page_num, s.pos, s.uid, e.key ORDER BY e.id DESC) = 1
),
gg_l3 AS (
  SELECT s.ref, s.page_num, s.pos, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM gg_l2 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.ref, s.page_num, s.pos, s.uid, e.key ORDER BY e.id DESC) = 1
),
gg_l4 AS (
  SELECT s.ref, s.page_num, s.pos, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM gg_l3 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.ref, s.page_num, s.pos, s.uid, e.key ORDER BY e.id DESC) = 1
),
gg_l5 AS (
  SELECT s.ref, s.page_num, s.pos, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM gg_l4 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.ref, s.page_num, s.pos, s.uid, e.key ORDER BY e.id DESC) = 1
),
gg_l6 AS (
  SELECT s.ref, s.page_num, s.pos, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM gg_l5 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.ref, s.page_num, s.pos, s.uid, e.key ORDER BY e.id DESC) = 1
),
gg_l7 AS (
  SELECT s.ref, s.page_num, s.pos, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM gg_l6 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.ref, s.page_num, s.pos, s.uid, e.key ORDER BY e.id DESC) = 1
),
gg_l8 AS (
  SELECT s.ref, s.page_num, s.pos, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM gg_l7 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.ref, s.page_num, s.pos, s.uid, e.key ORDER BY e.id DESC) = 1
),
gg_l9 AS (
  SELECT s.ref, s.page_num, s.pos, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM gg_l8 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.ref, s.page_num, s.pos, s.uid, e.key ORDER BY e.id DESC) = 1
),
gg_l10 AS (
  SELECT s.ref, s.page_num, s.pos, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM gg_l9 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.ref, s.page_num, s.pos, s.uid, e.key ORDER BY e.id DESC) = 1
),
gg_raw AS (
  SELECT ref, page_num, pos, name, v, t, text FROM gg_l0 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT ref, page_num, pos, name, v, t, text FROM gg_l1 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT ref, page_num, pos, name, v, t, text FROM gg_l2 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT ref, page_num, pos, name, v, t, text FROM gg_l3 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT ref, page_num, pos, name, v, t, text FROM gg_l4 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT ref, page_num, pos, name, v, t, text FROM gg_l5 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT ref, page_num, pos, name, v, t, text FROM gg_l6 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT ref, page_num, pos, name, v, t, text FROM gg_l7 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT ref, page_num, pos, name, v, t, text FROM gg_l8 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT ref, page_num, pos, name, v, t, text FROM gg_l9 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT ref, page_num, pos, name, v, t, text FROM gg_l10 WHERE t NOT IN ('OBJECT', 'ARRAY')
),
gg_deep AS (SELECT count(*) AS n FROM gg_l10 WHERE t IN ('OBJECT', 'ARRAY')),
gg_n1 AS (
  SELECT *, CASE WHEN t IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(TRY_CAST(v AS DOUBLE) AS VARCHAR) END AS s
  FROM gg_raw
),
gg_n2 AS (
  SELECT *, starts_with(s, '-') AS neg, split_part(split_part(ltrim(s, '-'), 'e', 1), '.', 1) AS ip,
    split_part(split_part(ltrim(s, '-'), 'e', 1), '.', 2) AS fp,
    COALESCE(TRY_CAST(NULLIF(split_part(ltrim(s, '-'), 'e', 2), '') AS INTEGER), 0) AS e0
  FROM gg_n1
),
gg_n3 AS (
  SELECT *, rtrim(ltrim(ip || fp, '0'), '0') AS dg,
    CAST(length(ip) + e0 - (length(ip || fp) - length(ltrim(ip || fp, '0'))) - 1 AS INTEGER) AS ex
  FROM gg_n2
),
gg_leaves AS (
  SELECT ref, page_num, pos, name, CASE WHEN t = 'TEXT' THEN text WHEN t = 'VARCHAR' THEN json_extract_string(v, '$') WHEN t = 'BOOLEAN' THEN v WHEN t = 'NULL' THEN '' WHEN s IS NOT NULL THEN CASE WHEN s = 'inf' THEN '+Inf' WHEN s = '-inf' THEN '-Inf' WHEN s = 'nan' OR s = '-nan' THEN 'NaN' WHEN dg = '' THEN CASE WHEN neg THEN '-0' ELSE '0' END ELSE (CASE WHEN neg THEN '-' ELSE '' END) || CASE WHEN ex < -4 OR ex >= 6 THEN left(dg, 1) || CASE WHEN length(dg) > 1 THEN '.' || substr(dg, 2) ELSE '' END || 'e' || CASE WHEN ex < 0 THEN '-' ELSE '+' END || lpad(CAST(abs(ex) AS VARCHAR), 2, '0') WHEN ex >= 0 THEN rpad(left(dg, ex + 1), ex + 1, '0') || CASE WHEN length(dg) > ex + 1 THEN '.' || substr(dg, ex + 2) ELSE '' END ELSE '0.' || repeat('0', -ex - 1) || dg END END ELSE v END AS value
  FROM gg_n3
),
rg_src AS (
  WITH d AS (SELECT * FROM (SELECT DISTINCT ON (seq) * FROM datastore_records WHERE id IS NOT NULL AND id <> '' AND NOT COALESCE(tombstoned, false) AND starts_with(type, 'group') ORDER BY seq))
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
rg_l0 AS (SELECT * FROM rg_src),
rg_l1 AS (
  SELECT s.seq, s.id, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM rg_l0 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.seq, s.id, s.uid, e.key ORDER BY e.id DESC) = 1
),
rg_l2 AS (
  SELECT s.seq, s.id, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM rg_l1 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.seq, s.id, s.uid, e.key ORDER BY e.id DESC) = 1
),
rg_l3 AS (
  SELECT s.seq, s.id, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM rg_l2 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.seq, s.id, s.uid, e.key ORDER BY e.id DESC) = 1
),
rg_l4 AS (
  SELECT s.seq, s.id, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM rg_l3 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.seq, s.id, s.uid, e.key ORDER BY e.id DESC) = 1
),
rg_l5 AS (
  SELECT s.seq, s.id, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM rg_l4 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.seq, s.id, s.uid, e.key ORDER BY e.id DESC) = 1
),
rg_l6 AS (
  SELECT s.seq, s.id, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM rg_l5 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.seq, s.id, s.uid, e.key ORDER BY e.id DESC) = 1
),
rg_l7 AS (
  SELECT s.seq, s.id, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM rg_l6 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.seq, s.id, s.uid, e.key ORDER BY e.id DESC) = 1
),
rg_l8 AS (
  SELECT s.seq, s.id, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM rg_l7 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.seq, s.id, s.uid, e.key ORDER BY e.id DESC) = 1
),
rg_l9 AS (
  SELECT s.seq, s.id, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM rg_l8 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.seq, s.id, s.uid, e.key ORDER BY e.id DESC) = 1
),
rg_l10 AS (
  SELECT s.seq, s.id, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM rg_l9 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.seq, s.id, s.uid, e.key ORDER BY e.id DESC) = 1
),
rg_raw AS (
  SELECT seq, id, name, v, t, text FROM rg_l0 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT seq, id, name, v, t, text FROM rg_l1 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT seq, id, name, v, t, text FROM rg_l2 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT seq, id, name, v, t, text FROM rg_l3 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT seq, id, name, v, t, text FROM rg_l4 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT seq, id, name, v, t, text FROM rg_l5 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT seq, id, name, v, t, text FROM rg_l6 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT seq, id, name, v, t, text FROM rg_l7 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT seq, id, name, v, t, text FROM rg_l8 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT seq, id, name, v, t, text FROM rg_l9 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT seq, id, name, v, t, text FROM rg_l10 WHERE t NOT IN ('OBJECT', 'ARRAY')
),
rg_deep AS (SELECT count(*) AS n FROM rg_l10 WHERE t IN ('OBJECT', 'ARRAY')),
rg_n1 AS (
  SELECT *, CASE WHEN t IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(TRY_CAST(v AS DOUBLE) AS VARCHAR) END AS s
  FROM rg_raw
),
rg_n2 AS (
  SELECT *, starts_with(s, '-') AS neg, split_part(split_part(ltrim(s, '-'), 'e', 1), '.', 1) AS ip,
    split_part(split_part(ltrim(s, '-'), 'e', 1), '.', 2) AS fp,
    COALESCE(TRY_CAST(NULLIF(split_part(ltrim(s, '-'), 'e', 2), '') AS INTEGER), 0) AS e0
  FROM rg_n1
),
rg_n3 AS (
  SELECT *, rtrim(ltrim(ip || fp, '0'), '0') AS dg,
    CAST(length(ip) + e0 - (length(ip || fp) - length(ltrim(ip || fp, '0'))) - 1 AS INTEGER) AS ex
  FROM rg_n2
),
rg_leaves AS (
  SELECT seq, id, name, CASE WHEN t = 'TEXT' THEN text WHEN t = 'VARCHAR' THEN json_extract_string(v, '$') WHEN t = 'BOOLEAN' THEN v WHEN t = 'NULL' THEN '' WHEN s IS NOT NULL THEN CASE WHEN s = 'inf' THEN '+Inf' WHEN s = '-inf' THEN '-Inf' WHEN s = 'nan' OR s = '-nan' THEN 'NaN' WHEN dg = '' THEN CASE WHEN neg THEN '-0' ELSE '0' END ELSE (CASE WHEN neg THEN '-' ELSE '' END) || CASE WHEN ex < -4 OR ex >= 6 THEN left(dg, 1) || CASE WHEN length(dg) > 1 THEN '.' || substr(dg, 2) ELSE '' END || 'e' || CASE WHEN ex < 0 THEN '-' ELSE '+' END || lpad(CAST(abs(ex) AS VARCHAR), 2, '0') WHEN ex >= 0 THEN rpad(left(dg, ex + 1), ex + 1, '0') || CASE WHEN length(dg) > ex + 1 THEN '.' || substr(dg, ex + 2) ELSE '' END ELSE '0.' || repeat('0', -ex - 1) || dg END END ELSE v END AS value
  FROM rg_n3
),
gp_src AS (
  SELECT ref, page_num, pos, '' AS uid, '' AS name, row_json AS v, 'OBJECT' AS t, CAST(NULL AS VARCHAR) AS text
  FROM (SELECT e.*, r.row_json FROM (SELECT page_num, pos,
    COALESCE(NULLIF(CASE WHEN json_type(row_json, '$."Identity Id"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Identity Id"') ELSE '' END, ''), NULLIF(CASE WHEN json_type(row_json, '$."Id"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Id"') ELSE '' END, ''), NULLIF(CASE WHEN json_type(row_json, '$."Identity Email"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Identity Email"') ELSE '' END, ''), NULLIF(CASE WHEN json_type(row_json, '$."Email"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Email"') ELSE '' END, ''), '') AS "ref"
  FROM (SELECT DISTINCT page_num, pos, row_json FROM owner_grid) raw
  WHERE json_valid(row_json) AND json_type(row_json) = 'OBJECT') e JOIN (SELECT DISTINCT page_num, pos, row_json FROM owner_grid) r USING (page_num, pos)) WHERE ref <> ''
),
gp_l0 AS (SELECT * FROM gp_src),
gp_l1 AS (
  SELECT s.ref, s.page_num, s.pos, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM gp_l0 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY') AND (s.name <> '' OR e.key NOT IN ('Identity Id','Id','Identity Name','Identity Email','Email','Alt Email','Phone','Mobile Phone'))
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.ref, s.page_num, s.pos, s.uid, e.key ORDER BY e.id DESC) = 1
),
gp_l2 AS (
  SELECT s.ref, s.page_num, s.pos, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM gp_l1 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.ref, s.page_num, s.pos, s.uid, e.key ORDER BY e.id DESC) = 1
),
gp_l3 AS (
  SELECT s.ref, s.page_num, s.pos, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM gp_l2 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.ref, s.page_num, s.pos, s.uid, e.key ORDER BY e.id DESC) = 1
),
gp_l4 AS (
  SELECT s.ref, s.page_num, s.pos, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM gp_l3 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.ref, s.page_num, s.pos, s.uid, e.key ORDER BY e.id DESC) = 1
),
gp_l5 AS (
  SELECT s.ref, s.page_num, s.pos, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM gp_l4 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.ref, s.page_num, s.pos, s.uid, e.key ORDER BY e.id DESC) = 1
),
gp_l6 AS (
  SELECT s.ref, s.page_num, s.pos, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM gp_l5 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.ref, s.page_num, s.pos, s.uid, e.key ORDER BY e.id DESC) = 1
),
gp_l7 AS (
  SELECT s.ref, s.page_num, s.pos, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM gp_l6 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.ref, s.page_num, s.pos, s.uid, e.key ORDER BY e.id DESC) = 1
),
gp_l8 AS (
  SELECT s.ref, s.page_num, s.pos, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM gp_l7 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.ref, s.page_num, s.pos, s.uid, e.key ORDER BY e.id DESC) = 1
),
gp_l9 AS (
  SELECT s.ref, s.page_num, s.pos, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM gp_l8 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.ref, s.page_num, s.pos, s.uid, e.key ORDER BY e.id DESC) = 1
),
gp_l10 AS (
  SELECT s.ref, s.page_num, s.pos, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM gp_l9 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.ref, s.page_num, s.pos, s.uid, e.key ORDER BY e.id DESC) = 1
),
gp_raw AS (
  SELECT ref, page_num, pos, name, v, t, text FROM gp_l0 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT ref, page_num, pos, name, v, t, text FROM gp_l1 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT ref, page_num, pos, name, v, t, text FROM gp_l2 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT ref, page_num, pos, name, v, t, text FROM gp_l3 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT ref, page_num, pos, name, v, t, text FROM gp_l4 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT ref, page_num, pos, name, v, t, text FROM gp_l5 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT ref, page_num, pos, name, v, t, text FROM gp_l6 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT ref, page_num, pos, name, v, t, text FROM gp_l7 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT ref, page_num, pos, name, v, t, text FROM gp_l8 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT ref, page_num, pos, name, v, t, text FROM gp_l9 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT ref, page_num, pos, name, v, t, text FROM gp_l10 WHERE t NOT IN ('OBJECT', 'ARRAY')
),
gp_deep AS (SELECT count(*) AS n FROM gp_l10 WHERE t IN ('OBJECT', 'ARRAY')),
gp_n1 AS (
  SELECT *, CASE WHEN t IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(TRY_CAST(v AS DOUBLE) AS VARCHAR) END AS s
  FROM gp_raw
),
gp_n2 AS (
  SELECT *, starts_with(s, '-') AS neg, split_part(split_part(ltrim(s, '-'), 'e', 1), '.', 1) AS ip,
    split_part(split_part(ltrim(s, '-'), 'e', 1), '.', 2) AS fp,
    COALESCE(TRY_CAST(NULLIF(split_part(ltrim(s, '-'), 'e', 2), '') AS INTEGER), 0) AS e0
  FROM gp_n1
),
gp_n3 AS (
  SELECT *, rtrim(ltrim(ip || fp, '0'), '0') AS dg,
    CAST(length(ip) + e0 - (length(ip || fp) - length(ltrim(ip || fp, '0'))) - 1 AS INTEGER) AS ex
  FROM gp_n2
),
gp_leaves AS (
  SELECT ref, page_num, pos, name, CASE WHEN t = 'TEXT' THEN text WHEN t = 'VARCHAR' THEN json_extract_string(v, '$') WHEN t = 'BOOLEAN' THEN v WHEN t = 'NULL' THEN '' WHEN s IS NOT NULL THEN CASE WHEN s = 'inf' THEN '+Inf' WHEN s = '-inf' THEN '-Inf' WHEN s = 'nan' OR s = '-nan' THEN 'NaN' WHEN dg = '' THEN CASE WHEN neg THEN '-0' ELSE '0' END ELSE (CASE WHEN neg THEN '-' ELSE '' END) || CASE WHEN ex < -4 OR ex >= 6 THEN left(dg, 1) || CASE WHEN length(dg) > 1 THEN '.' || substr(dg, 2) ELSE '' END || 'e' || CASE WHEN ex < 0 THEN '-' ELSE '+' END || lpad(CAST(abs(ex) AS VARCHAR), 2, '0') WHEN ex >= 0 THEN rpad(left(dg, ex + 1), ex + 1, '0') || CASE WHEN length(dg) > ex + 1 THEN '.' || substr(dg, ex + 2) ELSE '' END ELSE '0.' || repeat('0', -ex - 1) || dg END END ELSE v END AS value
  FROM gp_n3
),
rp_src AS (
  WITH d AS (SELECT * FROM (SELECT DISTINCT ON (seq) * FROM datastore_records WHERE id IS NOT NULL AND id <> '' AND NOT COALESCE(tombstoned, false) AND starts_with(type, 'identity') ORDER BY seq))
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
rp_l0 AS (SELECT * FROM rp_src),
rp_l1 AS (
  SELECT s.seq, s.id, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM rp_l0 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.seq, s.id, s.uid, e.key ORDER BY e.id DESC) = 1
),
rp_l2 AS (
  SELECT s.seq, s.id, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM rp_l1 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.seq, s.id, s.uid, e.key ORDER BY e.id DESC) = 1
),
rp_l3 AS (
  SELECT s.seq, s.id, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM rp_l2 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.seq, s.id, s.uid, e.key ORDER BY e.id DESC) = 1
),
rp_l4 AS (
  SELECT s.seq, s.id, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM rp_l3 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.seq, s.id, s.uid, e.key ORDER BY e.id DESC) = 1
),
rp_l5 AS (
  SELECT s.seq, s.id, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM rp_l4 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.seq, s.id, s.uid, e.key ORDER BY e.id DESC) = 1
),
rp_l6 AS (
  SELECT s.seq, s.id, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM rp_l5 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.seq, s.id, s.uid, e.key ORDER BY e.id DESC) = 1
),
rp_l7 AS (
  SELECT s.seq, s.id, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM rp_l6 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.seq, s.id, s.uid, e.key ORDER BY e.id DESC) = 1
),
rp_l8 AS (
  SELECT s.seq, s.id, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM rp_l7 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.seq, s.id, s.uid, e.key ORDER BY e.id DESC) = 1
),
rp_l9 AS (
  SELECT s.seq, s.id, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM rp_l8 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.seq, s.id, s.uid, e.key ORDER BY e.id DESC) = 1
),
rp_l10 AS (
  SELECT s.seq, s.id, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM rp_l9 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY')
  QUALIFY s.t = 'ARRAY' OR row_number() OVER (PARTITION BY s.seq, s.id, s.uid, e.key ORDER BY e.id DESC) = 1
),
rp_raw AS (
  SELECT seq, id, name, v, t, text FROM rp_l0 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT seq, id, name, v, t, text FROM rp_l1 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT seq, id, name, v, t, text FROM rp_l2 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT seq, id, name, v, t, text FROM rp_l3 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT seq, id, name, v, t, text FROM rp_l4 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT seq, id, name, v, t, text FROM rp_l5 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT seq, id, name, v, t, text FROM rp_l6 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT seq, id, name, v, t, text FROM rp_l7 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT seq, id, name, v, t, text FROM rp_l8 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT seq, id, name, v, t, text FROM rp_l9 WHERE t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT seq, id, name, v, t, text FROM rp_l10 WHERE t NOT IN ('OBJECT', 'ARRAY')
),
rp_deep AS (SELECT count(*) AS n FROM rp_l10 WHERE t IN ('OBJECT', 'ARRAY')),
rp_n1 AS (
  SELECT *, CASE WHEN t IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(TRY_CAST(v AS DOUBLE) AS VARCHAR) END AS s
  FROM rp_raw
),
rp_n2 AS (
  SELECT *, starts_with(s, '-') AS neg, split_part(split_part(ltrim(s, '-'), 'e', 1), '.', 1) AS ip,
    split_part(split_part(ltrim(s, '-'), 'e', 1), '.', 2) AS fp,
    COALESCE(TRY_CAST(NULLIF(split_part(ltrim(s, '-'), 'e', 2), '') AS INTEGER), 0) AS e0
  FROM rp_n1
),
rp_n3 AS (
  SELECT *, rtrim(ltrim(ip || fp, '0'), '0') AS dg,
    CAST(length(ip) + e0 - (length(ip || fp) - length(ltrim(ip || fp, '0'))) - 1 AS INTEGER) AS ex
  FROM rp_n2
),
rp_leaves AS (
  SELECT seq, id, name, CASE WHEN t = 'TEXT' THEN text WHEN t = 'VARCHAR' THEN json_extract_string(v, '$') WHEN t = 'BOOLEAN' THEN v WHEN t = 'NULL' THEN '' WHEN s IS NOT NULL THEN CASE WHEN s = 'inf' THEN '+Inf' WHEN s = '-inf' THEN '-Inf' WHEN s = 'nan' OR s = '-nan' THEN 'NaN' WHEN dg = '' THEN CASE WHEN neg THEN '-0' ELSE '0' END ELSE (CASE WHEN neg THEN '-' ELSE '' END) || CASE WHEN ex < -4 OR ex >= 6 THEN left(dg, 1) || CASE WHEN length(dg) > 1 THEN '.' || substr(dg, 2) ELSE '' END || 'e' || CASE WHEN ex < 0 THEN '-' ELSE '+' END || lpad(CAST(abs(ex) AS VARCHAR), 2, '0') WHEN ex >= 0 THEN rpad(left(dg, ex + 1), ex + 1, '0') || CASE WHEN length(dg) > ex + 1 THEN '.' || substr(dg, ex + 2) ELSE '' END ELSE '0.' || repeat('0', -ex - 1) || dg END END ELSE v END AS value
  FROM rp_n3
),
nm AS (
  SELECT name, 'accounts' AS writer FROM ga_leaves WHERE value <> '' UNION ALL SELECT name, 'accounts' FROM ra_leaves
  UNION ALL SELECT name, 'groups' AS writer FROM gg_leaves WHERE value <> '' UNION ALL SELECT name, 'groups' FROM rg_leaves
  UNION ALL SELECT name, 'persons' AS writer FROM gp_leaves WHERE value <> '' UNION ALL SELECT name, 'persons' FROM rp_leaves
)
SELECT * FROM (SELECT name AS attribute_ref, list_sort(list(DISTINCT writer)) AS writers FROM nm WHERE name <> '' GROUP BY name) WHERE (SELECT error('value nested too deep') WHERE (SELECT n FROM ga_deep) + (SELECT n FROM ra_deep) + (SELECT n FROM gg_deep) + (SELECT n FROM rg_deep) + (SELECT n FROM gp_deep) + (SELECT n FROM rp_deep) > 0) IS NULL

-- Leftover account-grid columns of each element flattened to non-empty name/value rows (greater value on name collisions).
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
)
SELECT * FROM (SELECT page_num, pos, ref AS account_ref, name, max(value) AS value FROM g_leaves WHERE value <> '' GROUP BY ALL) WHERE (SELECT error('value nested too deep') WHERE (SELECT n FROM g_deep) > 0) IS NULL

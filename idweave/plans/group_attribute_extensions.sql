-- One extension per group: merged attributes ordered by first write, ties by name.
WITH g_src AS (
  SELECT ref, page_num, pos, '' AS uid, '' AS name, row_json AS v, 'OBJECT' AS t, CAST(NULL AS VARCHAR) AS text
  FROM (SELECT e.*, r.row_json FROM (SELECT page_num, pos,
    COALESCE(NULLIF(CASE WHEN json_type(row_json, '$."Group Id"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Group Id"') ELSE '' END, ''), NULLIF(CASE WHEN json_type(row_json, '$."Id"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Id"') ELSE '' END, ''), NULLIF(CASE WHEN json_type(row_json, '$."Group Name"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Group Name"') ELSE '' END, ''), '') AS "ref"
  FROM (SELECT DISTINCT page_num, pos, row_json FROM group_grid) raw
  WHERE json_valid(row_json) AND json_type(row_json) = 'OBJECT') e JOIN (SELECT DISTINCT page_num, pos, row_json FROM group_grid) r USING (page_num, pos)) WHERE ref <> ''
),
g_l0 AS (SELECT * FROM g_src),
g_l1 AS (
  SELECT s.ref, s.page_num, s.pos, s.uid || '/' || e.id AS uid,
    CASE WHEN s.name = '' THEN e.key ELSE s.name || '.' || e.key END AS name,
    CAST(e.value AS VARCHAR) AS v, e.type AS t, CAST(NULL AS VARCHAR) AS text
  FROM g_l0 s, json_each(s.v) e
  WHERE s.t IN ('OBJECT', 'ARRAY') AND (s.name <> '' OR e.key NOT IN ('Group Id','Id','Group Name','Description','Data Source Name','Data Source Platform'))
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
    COALESCE(NULLIF(CASE WHEN json_type(row_json, '$."Group Id"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Group Id"') ELSE '' END, ''), NULLIF(CASE WHEN json_type(row_json, '$."Id"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Id"') ELSE '' END, ''), NULLIF(CASE WHEN json_type(row_json, '$."Group Name"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Group Name"') ELSE '' END, ''), '') AS "ref"
  FROM (SELECT page_num, pos, row_json FROM group_grid) raw
  WHERE json_valid(row_json) AND json_type(row_json) = 'OBJECT') WHERE ref <> ''
  UNION SELECT id FROM datastore_records WHERE starts_with(type, 'group') AND id <> '' AND NOT COALESCE(tombstoned, false)
),
ents AS (SELECT ref, list({'ref': name, 'name': name, 'value': value} ORDER BY first_at, name) AS attributes FROM merged GROUP BY ref)
SELECT * FROM (SELECT t.ref AS group_ref, COALESCE(e.attributes, []) AS attributes FROM touch t LEFT JOIN ents e USING (ref)) WHERE (SELECT error('value nested too deep') WHERE (SELECT n FROM g_deep) + (SELECT n FROM r_deep) > 0) IS NULL

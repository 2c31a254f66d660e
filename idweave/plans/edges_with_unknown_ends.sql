-- Live membership and role edges whose account, group or role is known nowhere else.
WITH e AS (
  SELECT DISTINCT type AS edge_type, "from" AS f, "to" AS t
  FROM datastore_records
  WHERE (starts_with(type, 'edge.membership') OR starts_with(type, 'edge.role')) AND NOT COALESCE(tombstoned, false) AND "from" <> '' AND "to" <> ''
), ka AS (
  SELECT ref FROM (SELECT page_num, pos,
    COALESCE(NULLIF(CASE WHEN json_type(row_json, '$."Id"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Id"') ELSE '' END, ''), NULLIF(CASE WHEN json_type(row_json, '$."Email"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Email"') ELSE '' END, ''), '') AS "ref"
  FROM (SELECT page_num, pos, row_json FROM account_grid) raw
  WHERE json_valid(row_json) AND json_type(row_json) = 'OBJECT') WHERE ref <> ''
  UNION SELECT id FROM datastore_records WHERE starts_with(type, 'principal.account') AND NOT COALESCE(tombstoned, false) AND id <> ''
), kg AS (
  SELECT ref FROM (SELECT page_num, pos,
    COALESCE(NULLIF(CASE WHEN json_type(row_json, '$."Group Id"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Group Id"') ELSE '' END, ''), NULLIF(CASE WHEN json_type(row_json, '$."Id"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Id"') ELSE '' END, ''), NULLIF(CASE WHEN json_type(row_json, '$."Group Name"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Group Name"') ELSE '' END, ''), '') AS "ref"
  FROM (SELECT page_num, pos, row_json FROM group_grid) raw
  WHERE json_valid(row_json) AND json_type(row_json) = 'OBJECT') WHERE ref <> ''
  UNION SELECT id FROM datastore_records WHERE starts_with(type, 'group') AND NOT COALESCE(tombstoned, false) AND id <> ''
), kr AS (
  SELECT ref FROM (SELECT page_num, pos,
    CASE WHEN json_type(row_json, '$."Id"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Id"') ELSE '' END AS "ref"
  FROM (SELECT page_num, pos, row_json FROM role_grid) raw
  WHERE json_valid(row_json) AND json_type(row_json) = 'OBJECT') WHERE ref <> ''
), m AS (
  SELECT edge_type, f, t,
    CASE WHEN starts_with(edge_type, 'edge.membership') THEN f NOT IN (SELECT ref FROM kg) ELSE f NOT IN (SELECT ref FROM kr) END AS f_missing,
    t NOT IN (SELECT ref FROM ka) AS t_missing
  FROM e
)
SELECT edge_type, f AS from_ref, t AS to_ref,
  CASE WHEN f_missing AND t_missing THEN 'both' WHEN f_missing THEN 'from' ELSE 'to' END AS missing_side
FROM m WHERE f_missing OR t_missing

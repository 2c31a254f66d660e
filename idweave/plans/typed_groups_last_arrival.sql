-- Typed groups from each group ref's last-arriving element.
WITH el AS (
  SELECT page_num, pos,
    COALESCE(NULLIF(CASE WHEN json_type(row_json, '$."Group Id"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Group Id"') ELSE '' END, ''), NULLIF(CASE WHEN json_type(row_json, '$."Id"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Id"') ELSE '' END, ''), NULLIF(CASE WHEN json_type(row_json, '$."Group Name"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Group Name"') ELSE '' END, ''), '') AS "ref",
    CASE WHEN json_type(row_json, '$."Group Name"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Group Name"') ELSE '' END AS "gn",
    CASE WHEN json_type(row_json, '$."Group Display Name"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Group Display Name"') ELSE '' END AS "gdn",
    CASE WHEN json_type(row_json, '$."Description"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Description"') ELSE '' END AS "d"
  FROM (SELECT page_num, pos, row_json FROM group_grid) raw
  WHERE json_valid(row_json) AND json_type(row_json) = 'OBJECT'
)
SELECT ref AS group_ref, COALESCE(NULLIF(gn, ''), gdn) AS name, d AS description FROM (
  SELECT *, row_number() OVER (PARTITION BY ref ORDER BY page_num DESC, pos DESC) AS rn FROM el WHERE ref <> '') WHERE rn = 1

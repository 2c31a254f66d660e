-- Typed roles from each role ref's last-arriving element.
WITH el AS (
  SELECT page_num, pos,
    CASE WHEN json_type(row_json, '$."Id"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Id"') ELSE '' END AS "ref",
    CASE WHEN json_type(row_json, '$."Name"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Name"') ELSE '' END AS "n",
    CASE WHEN json_type(row_json, '$."Display Name"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Display Name"') ELSE '' END AS "dn",
    CASE WHEN json_type(row_json, '$."Domain"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Domain"') ELSE '' END AS "dom"
  FROM (SELECT page_num, pos, row_json FROM role_grid) raw
  WHERE json_valid(row_json) AND json_type(row_json) = 'OBJECT'
)
SELECT ref AS role_ref, COALESCE(NULLIF(dn, ''), n) AS name, dom AS description FROM (
  SELECT *, row_number() OVER (PARTITION BY ref ORDER BY page_num DESC, pos DESC) AS rn FROM el WHERE ref <> '') WHERE rn = 1

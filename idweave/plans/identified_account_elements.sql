-- Every identified account element once, before per-ref de-duplication.
WITH el AS (
  SELECT page_num, pos,
    COALESCE(NULLIF(CASE WHEN json_type(row_json, '$."Id"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Id"') ELSE '' END, ''), NULLIF(CASE WHEN json_type(row_json, '$."Email"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Email"') ELSE '' END, ''), '') AS "ref",
    CASE WHEN json_type(row_json, '$."Account Name"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Account Name"') ELSE '' END AS "an",
    CASE WHEN json_type(row_json, '$."Display Name"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Display Name"') ELSE '' END AS "dn",
    CASE WHEN json_type(row_json, '$."Status"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Status"') ELSE '' END AS "st",
    CASE WHEN json_type(row_json, '$."Data Source Id"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Data Source Id"') ELSE '' END AS "ds"
  FROM (SELECT DISTINCT page_num, pos, row_json FROM account_grid) raw
  WHERE json_valid(row_json) AND json_type(row_json) = 'OBJECT'
)
SELECT page_num, pos, ref AS account_ref, COALESCE(NULLIF(an, ''), NULLIF(dn, ''), ref) AS name, st AS status_raw, ds AS application_ref
FROM el WHERE ref <> ''

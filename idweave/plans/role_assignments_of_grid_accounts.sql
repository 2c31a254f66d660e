-- Application-role rows landed for every account ref of the account grid, distinct.
WITH r AS (SELECT account_id, row_json FROM account_role_grid WHERE json_valid(row_json) AND json_type(row_json) = 'OBJECT'), s AS (SELECT DISTINCT ref FROM (SELECT page_num, pos,
    COALESCE(NULLIF(CASE WHEN json_type(row_json, '$."Id"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Id"') ELSE '' END, ''), NULLIF(CASE WHEN json_type(row_json, '$."Email"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Email"') ELSE '' END, ''), '') AS "ref"
  FROM (SELECT page_num, pos, row_json FROM account_grid) raw
  WHERE json_valid(row_json) AND json_type(row_json) = 'OBJECT') WHERE ref <> '')
SELECT DISTINCT account_id, CASE WHEN json_type(row_json, '$."Role Id"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Role Id"') ELSE '' END AS role_ref, CASE WHEN json_type(row_json, '$."Role Name"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Role Name"') ELSE '' END AS role_name, CASE WHEN json_type(row_json, '$."Application"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Application"') ELSE '' END AS application
FROM r WHERE account_id IN (SELECT ref FROM s) AND CASE WHEN json_type(row_json, '$."Role Id"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Role Id"') ELSE '' END <> ''

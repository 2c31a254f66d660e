-- Enabled accounts that no owner-account link names, with their no-owner flag.
WITH a AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ref ORDER BY page_num DESC, pos DESC) AS rn FROM (SELECT page_num, pos,
    COALESCE(NULLIF(CASE WHEN json_type(row_json, '$."Id"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Id"') ELSE '' END, ''), NULLIF(CASE WHEN json_type(row_json, '$."Email"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Email"') ELSE '' END, ''), '') AS "ref",
    CASE WHEN json_type(row_json, '$."Status"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Status"') ELSE '' END AS "Status",
    CASE WHEN json_type(row_json, '$."Data Source Id"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Data Source Id"') ELSE '' END AS "Data Source Id",
    CASE WHEN json_type(row_json, '$."Accounts with No Owner"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Accounts with No Owner"') ELSE '' END AS "No Owner"
  FROM (SELECT page_num, pos, row_json FROM account_grid) raw
  WHERE json_valid(row_json) AND json_type(row_json) = 'OBJECT') WHERE ref <> '') WHERE rn = 1), l AS (SELECT DISTINCT a FROM (SELECT page_num, pos,
    CASE WHEN json_type(row_json, '$."Identity Id"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Identity Id"') ELSE '' END AS "i",
    CASE WHEN json_type(row_json, '$."Account Id"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Account Id"') ELSE '' END AS "a"
  FROM (SELECT page_num, pos, row_json FROM owner_account_grid) raw
  WHERE json_valid(row_json) AND json_type(row_json) = 'OBJECT') WHERE i <> '' AND a <> '')
SELECT ref AS account_ref, "Data Source Id" AS application_ref, "No Owner" <> '' AS flagged FROM a
WHERE (lower(regexp_replace("Status", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) NOT IN ('disabled','inactive','deactivated','suspended','deleted')) AND ref NOT IN (SELECT a FROM l)

-- Per role: accounts holding it through live role edges, and how many are disabled, privileged or unknown.
WITH r AS (
  SELECT DISTINCT "from" AS role, "to" AS a FROM datastore_records
  WHERE starts_with(type, 'edge.role') AND NOT COALESCE(tombstoned, false) AND "from" <> '' AND "to" <> ''
), acc AS (
  SELECT ref, NOT (lower(regexp_replace("Status", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) NOT IN ('disabled','inactive','deactivated','suspended','deleted')) AS disabled, (lower(regexp_replace("Is Privileged", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) NOT IN ('','false','0','no','n')) AS privileged
  FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ref ORDER BY page_num DESC, pos DESC) AS rn FROM (SELECT page_num, pos,
    COALESCE(NULLIF(CASE WHEN json_type(row_json, '$."Id"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Id"') ELSE '' END, ''), NULLIF(CASE WHEN json_type(row_json, '$."Email"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Email"') ELSE '' END, ''), '') AS "ref",
    CASE WHEN json_type(row_json, '$."Status"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Status"') ELSE '' END AS "Status",
    CASE WHEN json_type(row_json, '$."Is Privileged"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Is Privileged"') ELSE '' END AS "Is Privileged"
  FROM (SELECT page_num, pos, row_json FROM account_grid) raw
  WHERE json_valid(row_json) AND json_type(row_json) = 'OBJECT') WHERE ref <> '') WHERE rn = 1)
)
SELECT r.role AS role_ref, count(*) AS accounts, count(*) FILTER (WHERE acc.disabled) AS disabled_accounts,
       count(*) FILTER (WHERE acc.privileged) AS privileged_accounts, count(*) FILTER (WHERE acc.ref IS NULL) AS unknown_accounts
FROM r LEFT JOIN acc ON acc.ref = r.a GROUP BY r.role

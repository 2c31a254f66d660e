-- Enabled accounts whose last logon is unknown or before 2026-04-01 00:00 UTC.
WITH a AS (SELECT ref, "Data Source Id" AS app, (lower(regexp_replace("Status", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) NOT IN ('disabled','inactive','deactivated','suspended','deleted')) AS en, CASE WHEN regexp_full_match("Last Logon", '[+-]?[0-9]+') AND TRY_CAST("Last Logon" AS BIGINT) BETWEEN 1 AND 9223372036854775 THEN make_timestamp(TRY_CAST("Last Logon" AS BIGINT) * 1000) END AS ll FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ref ORDER BY page_num DESC, pos DESC) AS rn FROM (SELECT page_num, pos,
    COALESCE(NULLIF(CASE WHEN json_type(row_json, '$."Id"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Id"') ELSE '' END, ''), NULLIF(CASE WHEN json_type(row_json, '$."Email"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Email"') ELSE '' END, ''), '') AS "ref",
    CASE WHEN json_type(row_json, '$."Status"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Status"') ELSE '' END AS "Status",
    CASE WHEN json_type(row_json, '$."Last Logon"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Last Logon"') ELSE '' END AS "Last Logon",
    CASE WHEN json_type(row_json, '$."Data Source Id"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Data Source Id"') ELSE '' END AS "Data Source Id"
  FROM (SELECT page_num, pos, row_json FROM account_grid) raw
  WHERE json_valid(row_json) AND json_type(row_json) = 'OBJECT') WHERE ref <> '') WHERE rn = 1))
SELECT ref AS account_ref, app AS application_ref, ll AS last_login_at FROM a
WHERE en AND (ll IS NULL OR ll < TIMESTAMP '2026-04-01 00:00:00')

-- Typed accounts: one row per account ref from its last-arriving element.
WITH el AS (
  SELECT page_num, pos,
    COALESCE(NULLIF(CASE WHEN json_type(row_json, '$."Id"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Id"') ELSE '' END, ''), NULLIF(CASE WHEN json_type(row_json, '$."Email"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Email"') ELSE '' END, ''), '') AS "ref",
    CASE WHEN json_type(row_json, '$."Email"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Email"') ELSE '' END AS "Email",
    CASE WHEN json_type(row_json, '$."Account Name"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Account Name"') ELSE '' END AS "Account Name",
    CASE WHEN json_type(row_json, '$."Display Name"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Display Name"') ELSE '' END AS "Display Name",
    CASE WHEN json_type(row_json, '$."UPN"') = 'VARCHAR' THEN json_extract_string(row_json, '$."UPN"') ELSE '' END AS "UPN",
    CASE WHEN json_type(row_json, '$."Account Type"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Account Type"') ELSE '' END AS "Account Type",
    CASE WHEN json_type(row_json, '$."Status"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Status"') ELSE '' END AS "Status",
    CASE WHEN json_type(row_json, '$."Created"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Created"') ELSE '' END AS "Created",
    CASE WHEN json_type(row_json, '$."Last Logon"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Last Logon"') ELSE '' END AS "Last Logon",
    CASE WHEN json_type(row_json, '$."Disabled Time"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Disabled Time"') ELSE '' END AS "Disabled Time"
  FROM (SELECT page_num, pos, row_json FROM account_grid) raw
  WHERE json_valid(row_json) AND json_type(row_json) = 'OBJECT'
), last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ref ORDER BY page_num DESC, pos DESC) AS rn FROM el WHERE ref <> '') WHERE rn = 1
)
SELECT ref AS account_ref, CASE WHEN lower(regexp_replace("Account Type", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = '' THEN 'user' WHEN contains(lower(regexp_replace("Account Type", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 'service') OR contains(lower(regexp_replace("Account Type", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 'principal') OR contains(lower(regexp_replace("Account Type", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 'app') THEN 'service principal' WHEN contains(lower(regexp_replace("Account Type", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 'guest') THEN 'guest' WHEN contains(lower(regexp_replace("Account Type", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 'group') THEN 'group' WHEN contains(lower(regexp_replace("Account Type", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 'root') THEN 'root' ELSE 'user' END AS account_type,
       COALESCE(NULLIF("Account Name", ''), NULLIF("Display Name", ''), ref) AS name,
       "Display Name" AS display_name, "UPN" AS upn, (lower(regexp_replace("Status", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) NOT IN ('disabled','inactive','deactivated','suspended','deleted')) AS enabled, CASE WHEN lower(regexp_replace("Status", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = '' THEN '' WHEN lower(regexp_replace("Status", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('enabled','active','enable','ok') THEN 'enabled' WHEN lower(regexp_replace("Status", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('disabled','inactive','deactivated','suspended','deleted','disable') THEN 'disabled' ELSE 'other' END AS status,
       CASE WHEN regexp_full_match("Created", '[+-]?[0-9]+') AND TRY_CAST("Created" AS BIGINT) BETWEEN 1 AND 9223372036854775 THEN make_timestamp(TRY_CAST("Created" AS BIGINT) * 1000) END AS created_at, CASE WHEN regexp_full_match("Last Logon", '[+-]?[0-9]+') AND TRY_CAST("Last Logon" AS BIGINT) BETWEEN 1 AND 9223372036854775 THEN make_timestamp(TRY_CAST("Last Logon" AS BIGINT) * 1000) END AS last_login_at, CASE WHEN regexp_full_match("Disabled Time", '[+-]?[0-9]+') AND TRY_CAST("Disabled Time" AS BIGINT) BETWEEN 1 AND 9223372036854775 THEN make_timestamp(TRY_CAST("Disabled Time" AS BIGINT) * 1000) END AS disabled_at,
       NULLIF("Email", '') AS primary_email
FROM last

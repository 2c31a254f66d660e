-- Risk refs that appear, with category, weight of the last-arriving non-empty cell and accounts carrying each.
WITH e AS (WITH el AS (SELECT * FROM (SELECT page_num, pos,
    COALESCE(NULLIF(CASE WHEN json_type(row_json, '$."Id"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Id"') ELSE '' END, ''), NULLIF(CASE WHEN json_type(row_json, '$."Email"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Email"') ELSE '' END, ''), '') AS "ref",
    CASE WHEN json_type(row_json, '$."Accounts with MFA Not Enabled"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Accounts with MFA Not Enabled"') ELSE '' END AS "Accounts with MFA Not Enabled",
    CASE WHEN json_type(row_json, '$."Accounts with Password 90+ Days"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Accounts with Password 90+ Days"') ELSE '' END AS "Accounts with Password 90+ Days",
    CASE WHEN json_type(row_json, '$."Accounts with Password 180+ Days"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Accounts with Password 180+ Days"') ELSE '' END AS "Accounts with Password 180+ Days",
    CASE WHEN json_type(row_json, '$."Accounts with Password 365+ Days"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Accounts with Password 365+ Days"') ELSE '' END AS "Accounts with Password 365+ Days",
    CASE WHEN json_type(row_json, '$."Accounts with Password Never Set"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Accounts with Password Never Set"') ELSE '' END AS "Accounts with Password Never Set",
    CASE WHEN json_type(row_json, '$."Account Password Not Changed Since Public Breach"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Account Password Not Changed Since Public Breach"') ELSE '' END AS "Account Password Not Changed Since Public Breach",
    CASE WHEN json_type(row_json, '$."Accounts not used in 90+ Days"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Accounts not used in 90+ Days"') ELSE '' END AS "Accounts not used in 90+ Days",
    CASE WHEN json_type(row_json, '$."Accounts not used in 180+ Days"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Accounts not used in 180+ Days"') ELSE '' END AS "Accounts not used in 180+ Days",
    CASE WHEN json_type(row_json, '$."Accounts not used in 365+ Days"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Accounts not used in 365+ Days"') ELSE '' END AS "Accounts not used in 365+ Days",
    CASE WHEN json_type(row_json, '$."Accounts with 10+ Failed Login Attempts in 1 Hour"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Accounts with 10+ Failed Login Attempts in 1 Hour"') ELSE '' END AS "Accounts with 10+ Failed Login Attempts in 1 Hour",
    CASE WHEN json_type(row_json, '$."Shared Accounts"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Shared Accounts"') ELSE '' END AS "Shared Accounts",
    CASE WHEN json_type(row_json, '$."Account Group Deviation"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Account Group Deviation"') ELSE '' END AS "Account Group Deviation",
    CASE WHEN json_type(row_json, '$."Accounts with No Owner"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Accounts with No Owner"') ELSE '' END AS "Accounts with No Owner",
    CASE WHEN json_type(row_json, '$."Inactive Owners With Enabled Accounts"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Inactive Owners With Enabled Accounts"') ELSE '' END AS "Inactive Owners With Enabled Accounts",
    CASE WHEN json_type(row_json, '$."Privileged Accounts Not Vaulted"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Privileged Accounts Not Vaulted"') ELSE '' END AS "Privileged Accounts Not Vaulted",
    CASE WHEN json_type(row_json, '$."Breached Account(s)"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Breached Account(s)"') ELSE '' END AS "Breached Account(s)"
  FROM (SELECT DISTINCT page_num, pos, row_json FROM account_grid) raw
  WHERE json_valid(row_json) AND json_type(row_json) = 'OBJECT') WHERE ref <> '')
SELECT page_num, pos, ref AS account_ref, CAST(item AS INTEGER) AS item, risk_ref, name, category, weight, 1.0::DOUBLE AS confidence
FROM (
  SELECT page_num, pos, ref, 0 AS item, 'mfa-not-enabled' AS risk_ref, 'MFA Not Enabled' AS name, 'Password & Security' AS category, CASE WHEN regexp_full_match(regexp_replace("Accounts with MFA Not Enabled", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND COALESCE(isfinite(TRY_CAST(regexp_replace("Accounts with MFA Not Enabled", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)), false) THEN TRY_CAST(regexp_replace("Accounts with MFA Not Enabled", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END AS weight FROM el WHERE "Accounts with MFA Not Enabled" <> ''
  UNION ALL SELECT page_num, pos, ref, 1 AS item, 'password-age-90' AS risk_ref, 'Password Age 90+ Days' AS name, 'Password & Security' AS category, CASE WHEN regexp_full_match(regexp_replace("Accounts with Password 90+ Days", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND COALESCE(isfinite(TRY_CAST(regexp_replace("Accounts with Password 90+ Days", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)), false) THEN TRY_CAST(regexp_replace("Accounts with Password 90+ Days", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END AS weight FROM el WHERE "Accounts with Password 90+ Days" <> ''
  UNION ALL SELECT page_num, pos, ref, 2 AS item, 'password-age-180' AS risk_ref, 'Password Age 180+ Days' AS name, 'Password & Security' AS category, CASE WHEN regexp_full_match(regexp_replace("Accounts with Password 180+ Days", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND COALESCE(isfinite(TRY_CAST(regexp_replace("Accounts with Password 180+ Days", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)), false) THEN TRY_CAST(regexp_replace("Accounts with Password 180+ Days", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END AS weight FROM el WHERE "Accounts with Password 180+ Days" <> ''
  UNION ALL SELECT page_num, pos, ref, 3 AS item, 'password-age-365' AS risk_ref, 'Password Age 365+ Days' AS name, 'Password & Security' AS category, CASE WHEN regexp_full_match(regexp_replace("Accounts with Password 365+ Days", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND COALESCE(isfinite(TRY_CAST(regexp_replace("Accounts with Password 365+ Days", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)), false) THEN TRY_CAST(regexp_replace("Accounts with Password 365+ Days", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END AS weight FROM el WHERE "Accounts with Password 365+ Days" <> ''
  UNION ALL SELECT page_num, pos, ref, 4 AS item, 'password-never-set' AS risk_ref, 'Password Never Set' AS name, 'Password & Security' AS category, CASE WHEN regexp_full_match(regexp_replace("Accounts with Password Never Set", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND COALESCE(isfinite(TRY_CAST(regexp_replace("Accounts with Password Never Set", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)), false) THEN TRY_CAST(regexp_replace("Accounts with Password Never Set", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END AS weight FROM el WHERE "Accounts with Password Never Set" <> ''
  UNION ALL SELECT page_num, pos, ref, 5 AS item, 'password-not-changed-since-breach' AS risk_ref, 'Password Not Changed Since Public Breach' AS name, 'Password & Security' AS category, CASE WHEN regexp_full_match(regexp_replace("Account Password Not Changed Since Public Breach", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND COALESCE(isfinite(TRY_CAST(regexp_replace("Account Password Not Changed Since Public Breach", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)), false) THEN TRY_CAST(regexp_replace("Account Password Not Changed Since Public Breach", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END AS weight FROM el WHERE "Account Password Not Changed Since Public Breach" <> ''
  UNION ALL SELECT page_num, pos, ref, 6 AS item, 'stale-90' AS risk_ref, 'Not Used in 90+ Days' AS name, 'Account Activity' AS category, CASE WHEN regexp_full_match(regexp_replace("Accounts not used in 90+ Days", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND COALESCE(isfinite(TRY_CAST(regexp_replace("Accounts not used in 90+ Days", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)), false) THEN TRY_CAST(regexp_replace("Accounts not used in 90+ Days", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END AS weight FROM el WHERE "Accounts not used in 90+ Days" <> ''
  UNION ALL SELECT page_num, pos, ref, 7 AS item, 'stale-180' AS risk_ref, 'Not Used in 180+ Days' AS name, 'Account Activity' AS category, CASE WHEN regexp_full_match(regexp_replace("Accounts not used in 180+ Days", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND COALESCE(isfinite(TRY_CAST(regexp_replace("Accounts not used in 180+ Days", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)), false) THEN TRY_CAST(regexp_replace("Accounts not used in 180+ Days", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END AS weight FROM el WHERE "Accounts not used in 180+ Days" <> ''
  UNION ALL SELECT page_num, pos, ref, 8 AS item, 'stale-365' AS risk_ref, 'Not Used in 365+ Days' AS name, 'Account Activity' AS category, CASE WHEN regexp_full_match(regexp_replace("Accounts not used in 365+ Days", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND COALESCE(isfinite(TRY_CAST(regexp_replace("Accounts not used in 365+ Days", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)), false) THEN TRY_CAST(regexp_replace("Accounts not used in 365+ Days", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END AS weight FROM el WHERE "Accounts not used in 365+ Days" <> ''
  UNION ALL SELECT page_num, pos, ref, 9 AS item, 'failed-logins' AS risk_ref, '10+ Failed Login Attempts in 1 Hour' AS name, 'Account Activity' AS category, CASE WHEN regexp_full_match(regexp_replace("Accounts with 10+ Failed Login Attempts in 1 Hour", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND COALESCE(isfinite(TRY_CAST(regexp_replace("Accounts with 10+ Failed Login Attempts in 1 Hour", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)), false) THEN TRY_CAST(regexp_replace("Accounts with 10+ Failed Login Attempts in 1 Hour", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END AS weight FROM el WHERE "Accounts with 10+ Failed Login Attempts in 1 Hour" <> ''
  UNION ALL SELECT page_num, pos, ref, 10 AS item, 'shared-account' AS risk_ref, 'Shared Account' AS name, 'Account Statistics' AS category, CASE WHEN regexp_full_match(regexp_replace("Shared Accounts", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND COALESCE(isfinite(TRY_CAST(regexp_replace("Shared Accounts", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)), false) THEN TRY_CAST(regexp_replace("Shared Accounts", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END AS weight FROM el WHERE "Shared Accounts" <> ''
  UNION ALL SELECT page_num, pos, ref, 11 AS item, 'group-deviation' AS risk_ref, 'Account Group Deviation' AS name, 'Group Membership' AS category, CASE WHEN regexp_full_match(regexp_replace("Account Group Deviation", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND COALESCE(isfinite(TRY_CAST(regexp_replace("Account Group Deviation", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)), false) THEN TRY_CAST(regexp_replace("Account Group Deviation", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END AS weight FROM el WHERE "Account Group Deviation" <> ''
  UNION ALL SELECT page_num, pos, ref, 12 AS item, 'no-owner' AS risk_ref, 'No Owner' AS name, 'Owner Mapping' AS category, CASE WHEN regexp_full_match(regexp_replace("Accounts with No Owner", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND COALESCE(isfinite(TRY_CAST(regexp_replace("Accounts with No Owner", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)), false) THEN TRY_CAST(regexp_replace("Accounts with No Owner", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END AS weight FROM el WHERE "Accounts with No Owner" <> ''
  UNION ALL SELECT page_num, pos, ref, 13 AS item, 'inactive-owner-enabled' AS risk_ref, 'Inactive Owner With Enabled Account' AS name, 'Owner Mapping' AS category, CASE WHEN regexp_full_match(regexp_replace("Inactive Owners With Enabled Accounts", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND COALESCE(isfinite(TRY_CAST(regexp_replace("Inactive Owners With Enabled Accounts", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)), false) THEN TRY_CAST(regexp_replace("Inactive Owners With Enabled Accounts", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END AS weight FROM el WHERE "Inactive Owners With Enabled Accounts" <> ''
  UNION ALL SELECT page_num, pos, ref, 14 AS item, 'privileged-not-vaulted' AS risk_ref, 'Privileged Account Not Vaulted' AS name, 'Privilege' AS category, CASE WHEN regexp_full_match(regexp_replace("Privileged Accounts Not Vaulted", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND COALESCE(isfinite(TRY_CAST(regexp_replace("Privileged Accounts Not Vaulted", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)), false) THEN TRY_CAST(regexp_replace("Privileged Accounts Not Vaulted", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END AS weight FROM el WHERE "Privileged Accounts Not Vaulted" <> ''
  UNION ALL SELECT page_num, pos, ref, 15 AS item, 'breached-account' AS risk_ref, 'Breached Account' AS name, 'Breach Data' AS category, CASE WHEN regexp_full_match(regexp_replace("Breached Account(s)", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND COALESCE(isfinite(TRY_CAST(regexp_replace("Breached Account(s)", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)), false) THEN TRY_CAST(regexp_replace("Breached Account(s)", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END AS weight FROM el WHERE "Breached Account(s)" <> ''
) r
)
SELECT risk_ref, any_value(category) AS category, arg_max(weight, (page_num, pos)) AS weight, count(DISTINCT account_ref) AS accounts
FROM e GROUP BY risk_ref

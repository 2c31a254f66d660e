-- Per group: live members from membership edges and the summed risk weight of their accounts.
WITH m AS (
  SELECT DISTINCT "from" AS g, "to" AS a FROM datastore_records
  WHERE starts_with(type, 'edge.membership') AND NOT COALESCE(tombstoned, false) AND "from" <> '' AND "to" <> ''
), acc AS (
  SELECT ref, CASE WHEN "Accounts with MFA Not Enabled" <> '' THEN CASE WHEN regexp_full_match(regexp_replace("Accounts with MFA Not Enabled", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND COALESCE(isfinite(TRY_CAST(regexp_replace("Accounts with MFA Not Enabled", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)), false) THEN TRY_CAST(regexp_replace("Accounts with MFA Not Enabled", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END ELSE 0.0 END + CASE WHEN "Accounts with Password 90+ Days" <> '' THEN CASE WHEN regexp_full_match(regexp_replace("Accounts with Password 90+ Days", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND COALESCE(isfinite(TRY_CAST(regexp_replace("Accounts with Password 90+ Days", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)), false) THEN TRY_CAST(regexp_replace("Accounts with Password 90+ Days", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END ELSE 0.0 END + CASE WHEN "Accounts with Password 180+ Days" <> '' THEN CASE WHEN regexp_full_match(regexp_replace("Accounts with Password 180+ Days", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND COALESCE(isfinite(TRY_CAST(regexp_replace("Accounts with Password 180+ Days", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)), false) THEN TRY_CAST(regexp_replace("Accounts with Password 180+ Days", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END ELSE 0.0 END + CASE WHEN "Accounts with Password 365+ Days" <> '' THEN CASE WHEN regexp_full_match(regexp_replace("Accounts with Password 365+ Days", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND COALESCE(isfinite(TRY_CAST(regexp_replace("Accounts with Password 365+ Days", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)), false) THEN TRY_CAST(regexp_replace("Accounts with Password 365+ Days", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END ELSE 0.0 END + CASE WHEN "Accounts with Password Never Set" <> '' THEN CASE WHEN regexp_full_match(regexp_replace("Accounts with Password Never Set", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND COALESCE(isfinite(TRY_CAST(regexp_replace("Accounts with Password Never Set", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)), false) THEN TRY_CAST(regexp_replace("Accounts with Password Never Set", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END ELSE 0.0 END + CASE WHEN "Account Password Not Changed Since Public Breach" <> '' THEN CASE WHEN regexp_full_match(regexp_replace("Account Password Not Changed Since Public Breach", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND COALESCE(isfinite(TRY_CAST(regexp_replace("Account Password Not Changed Since Public Breach", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)), false) THEN TRY_CAST(regexp_replace("Account Password Not Changed Since Public Breach", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END ELSE 0.0 END + CASE WHEN "Accounts not used in 90+ Days" <> '' THEN CASE WHEN regexp_full_match(regexp_replace("Accounts not used in 90+ Days", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND COALESCE(isfinite(TRY_CAST(regexp_replace("Accounts not used in 90+ Days", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)), false) THEN TRY_CAST(regexp_replace("Accounts not used in 90+ Days", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END ELSE 0.0 END + CASE WHEN "Accounts not used in 180+ Days" <> '' THEN CASE WHEN regexp_full_match(regexp_replace("Accounts not used in 180+ Days", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND COALESCE(isfinite(TRY_CAST(regexp_replace("Accounts not used in 180+ Days", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)), false) THEN TRY_CAST(regexp_replace("Accounts not used in 180+ Days", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END ELSE 0.0 END + CASE WHEN "Accounts not used in 365+ Days" <> '' THEN CASE WHEN regexp_full_match(regexp_replace("Accounts not used in 365+ Days", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND COALESCE(isfinite(TRY_CAST(regexp_replace("Accounts not used in 365+ Days", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)), false) THEN TRY_CAST(regexp_replace("Accounts not used in 365+ Days", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END ELSE 0.0 END + CASE WHEN "Accounts with 10+ Failed Login Attempts in 1 Hour" <> '' THEN CASE WHEN regexp_full_match(regexp_replace("Accounts with 10+ Failed Login Attempts in 1 Hour", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND COALESCE(isfinite(TRY_CAST(regexp_replace("Accounts with 10+ Failed Login Attempts in 1 Hour", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)), false) THEN TRY_CAST(regexp_replace("Accounts with 10+ Failed Login Attempts in 1 Hour", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END ELSE 0.0 END + CASE WHEN "Shared Accounts" <> '' THEN CASE WHEN regexp_full_match(regexp_replace("Shared Accounts", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND COALESCE(isfinite(TRY_CAST(regexp_replace("Shared Accounts", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)), false) THEN TRY_CAST(regexp_replace("Shared Accounts", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END ELSE 0.0 END + CASE WHEN "Account Group Deviation" <> '' THEN CASE WHEN regexp_full_match(regexp_replace("Account Group Deviation", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND COALESCE(isfinite(TRY_CAST(regexp_replace("Account Group Deviation", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)), false) THEN TRY_CAST(regexp_replace("Account Group Deviation", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END ELSE 0.0 END + CASE WHEN "Accounts with No Owner" <> '' THEN CASE WHEN regexp_full_match(regexp_replace("Accounts with No Owner", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND COALESCE(isfinite(TRY_CAST(regexp_replace("Accounts with No Owner", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)), false) THEN TRY_CAST(regexp_replace("Accounts with No Owner", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END ELSE 0.0 END + CASE WHEN "Inactive Owners With Enabled Accounts" <> '' THEN CASE WHEN regexp_full_match(regexp_replace("Inactive Owners With Enabled Accounts", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND COALESCE(isfinite(TRY_CAST(regexp_replace("Inactive Owners With Enabled Accounts", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)), false) THEN TRY_CAST(regexp_replace("Inactive Owners With Enabled Accounts", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END ELSE 0.0 END + CASE WHEN "Privileged Accounts Not Vaulted" <> '' THEN CASE WHEN regexp_full_match(regexp_replace("Privileged Accounts Not Vaulted", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND COALESCE(isfinite(TRY_CAST(regexp_replace("Privileged Accounts Not Vaulted", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)), false) THEN TRY_CAST(regexp_replace("Privileged Accounts Not Vaulted", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END ELSE 0.0 END + CASE WHEN "Breached Account(s)" <> '' THEN CASE WHEN regexp_full_match(regexp_replace("Breached Account(s)", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND COALESCE(isfinite(TRY_CAST(regexp_replace("Breached Account(s)", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)), false) THEN TRY_CAST(regexp_replace("Breached Account(s)", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END ELSE 0.0 END AS risk FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ref ORDER BY page_num DESC, pos DESC) AS rn FROM (SELECT page_num, pos,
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
  FROM (SELECT page_num, pos, row_json FROM account_grid) raw
  WHERE json_valid(row_json) AND json_type(row_json) = 'OBJECT') WHERE ref <> '') WHERE rn = 1)
), j AS (SELECT m.g, COALESCE(acc.risk, 0.0) AS risk FROM m LEFT JOIN acc ON acc.ref = m.a)
SELECT g AS group_ref, count(*) AS members, count(*) FILTER (WHERE risk > 0) AS risky_members,
       sum(risk) AS total_risk, max(risk) AS max_risk
FROM j GROUP BY g

-- How the account feed's time cells parse: one row per (column, outcome) with element counts.
WITH el AS (SELECT page_num, pos,
    COALESCE(NULLIF(CASE WHEN json_type(row_json, '$."Id"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Id"') ELSE '' END, ''), NULLIF(CASE WHEN json_type(row_json, '$."Email"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Email"') ELSE '' END, ''), '') AS "ref",
    CASE WHEN json_type(row_json, '$."Created"') IS NULL THEN 'absent' WHEN json_type(row_json, '$."Created"') <> 'VARCHAR' THEN 'not_text' WHEN json_extract_string(row_json, '$."Created"') = '' THEN 'empty' WHEN regexp_full_match(json_extract_string(row_json, '$."Created"'), '[+-]?[0-9]+') AND TRY_CAST(json_extract_string(row_json, '$."Created"') AS BIGINT) BETWEEN 1 AND 9223372036854775 THEN 'parsed' ELSE 'rejected' END AS "o_Created",
    CASE WHEN json_type(row_json, '$."Last Logon"') IS NULL THEN 'absent' WHEN json_type(row_json, '$."Last Logon"') <> 'VARCHAR' THEN 'not_text' WHEN json_extract_string(row_json, '$."Last Logon"') = '' THEN 'empty' WHEN regexp_full_match(json_extract_string(row_json, '$."Last Logon"'), '[+-]?[0-9]+') AND TRY_CAST(json_extract_string(row_json, '$."Last Logon"') AS BIGINT) BETWEEN 1 AND 9223372036854775 THEN 'parsed' ELSE 'rejected' END AS "o_Last Logon",
    CASE WHEN json_type(row_json, '$."Disabled Time"') IS NULL THEN 'absent' WHEN json_type(row_json, '$."Disabled Time"') <> 'VARCHAR' THEN 'not_text' WHEN json_extract_string(row_json, '$."Disabled Time"') = '' THEN 'empty' WHEN regexp_full_match(json_extract_string(row_json, '$."Disabled Time"'), '[+-]?[0-9]+') AND TRY_CAST(json_extract_string(row_json, '$."Disabled Time"') AS BIGINT) BETWEEN 1 AND 9223372036854775 THEN 'parsed' ELSE 'rejected' END AS "o_Disabled Time"
  FROM (SELECT DISTINCT page_num, pos, row_json FROM account_grid) raw
  WHERE json_valid(row_json) AND json_type(row_json) = 'OBJECT'), i AS (SELECT * FROM el WHERE ref <> '')
SELECT 'Created' AS column_name, "o_Created" AS outcome, count(*) AS elements FROM i GROUP BY 2
UNION ALL
SELECT 'Last Logon' AS column_name, "o_Last Logon" AS outcome, count(*) AS elements FROM i GROUP BY 2
UNION ALL
SELECT 'Disabled Time' AS column_name, "o_Disabled Time" AS outcome, count(*) AS elements FROM i GROUP BY 2

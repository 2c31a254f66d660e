-- (group, account) pairs of the membership grid.
WITH el AS (
  SELECT page_num, pos,
    CASE WHEN json_type(row_json, '$."Group ID"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Group ID"') ELSE '' END AS "g",
    CASE WHEN json_type(row_json, '$."Account ID"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Account ID"') ELSE '' END AS "a"
  FROM (SELECT page_num, pos, row_json FROM membership_grid) raw
  WHERE json_valid(row_json) AND json_type(row_json) = 'OBJECT'
)
SELECT DISTINCT g AS group_ref, a AS account_ref FROM el WHERE g <> '' AND a <> ''

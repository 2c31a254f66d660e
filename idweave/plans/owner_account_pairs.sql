-- Owner-account pairs with the relationship of the pair's last-arriving element.
WITH el AS (
  SELECT page_num, pos,
    CASE WHEN json_type(row_json, '$."Identity Id"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Identity Id"') ELSE '' END AS "p",
    CASE WHEN json_type(row_json, '$."Account Id"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Account Id"') ELSE '' END AS "a",
    lower(regexp_replace(CASE WHEN json_type(row_json, '$."Relationship"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Relationship"') ELSE '' END, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS "rel"
  FROM (SELECT page_num, pos, row_json FROM owner_account_grid) raw
  WHERE json_valid(row_json) AND json_type(row_json) = 'OBJECT'
)
SELECT p AS person_ref, a AS account_ref, arg_max(rel, (page_num, pos)) AS relationship FROM el
WHERE p <> '' AND a <> '' GROUP BY p, a

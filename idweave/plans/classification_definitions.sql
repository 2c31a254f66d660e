-- Distinct classification refs with the name of the last-arriving entry and accounts carrying each.
WITH e AS (WITH el AS (SELECT * FROM (SELECT page_num, pos,
    COALESCE(NULLIF(CASE WHEN json_type(row_json, '$."Id"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Id"') ELSE '' END, ''), NULLIF(CASE WHEN json_type(row_json, '$."Email"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Email"') ELSE '' END, ''), '') AS "ref",
    CASE WHEN json_type(row_json, '$."Classifications"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Classifications"') ELSE '' END AS "Classifications",
    CASE WHEN json_type(row_json, '$."Is Privileged"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Is Privileged"') ELSE '' END AS "Is Privileged",
    CASE WHEN json_type(row_json, '$."Is Global Admin"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Is Global Admin"') ELSE '' END AS "Is Global Admin",
    CASE WHEN json_type(row_json, '$."Global Admin"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Global Admin"') ELSE '' END AS "Global Admin",
    CASE WHEN json_type(row_json, '$."Is Main Account"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Is Main Account"') ELSE '' END AS "Is Main Account"
  FROM (SELECT DISTINCT page_num, pos, row_json FROM account_grid) raw
  WHERE json_valid(row_json) AND json_type(row_json) = 'OBJECT') WHERE ref <> ''),
tags AS (
  SELECT page_num, pos, ref, t.i, t.tag FROM el,
    LATERAL (SELECT ordinality AS i, regexp_replace(x, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS tag FROM unnest(string_split_regex("Classifications", '[;,]')) WITH ORDINALITY AS u(x, ordinality)) t
), kept AS (
  SELECT page_num, pos, ref, i, regexp_replace(regexp_replace(lower(regexp_replace(tag, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '[^a-z0-9]+', '-', 'g'), '^-+|-+$', '', 'g') AS cref, tag AS name FROM tags WHERE tag <> '' AND regexp_replace(regexp_replace(lower(regexp_replace(tag, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '[^a-z0-9]+', '-', 'g'), '^-+|-+$', '', 'g') <> ''
), flags AS (
  SELECT page_num, pos, ref, 1000000 + 1 AS i, 'privileged' AS cref, 'Privileged' AS name FROM el WHERE (lower(regexp_replace("Is Privileged", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) NOT IN ('','false','0','no','n'))
  UNION ALL SELECT page_num, pos, ref, 1000000 + 2, 'global-admin', 'Global Admin' FROM el WHERE (lower(regexp_replace(COALESCE(NULLIF("Is Global Admin", ''), "Global Admin"), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) NOT IN ('','false','0','no','n'))
  UNION ALL SELECT page_num, pos, ref, 1000000 + 3, 'main-account', 'Main Account' FROM el WHERE (lower(regexp_replace("Is Main Account", '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) NOT IN ('','false','0','no','n'))
), allr AS (SELECT * FROM kept UNION ALL SELECT * FROM flags)
SELECT page_num, pos, ref AS account_ref, CAST(row_number() OVER (PARTITION BY page_num, pos ORDER BY i) - 1 AS INTEGER) AS item,
       cref AS classification_ref, name, 1.0::DOUBLE AS confidence
FROM allr
)
SELECT classification_ref, arg_max(name, (page_num, pos, item)) AS name, count(DISTINCT account_ref) AS accounts
FROM e GROUP BY classification_ref

-- Datasource ids with several (name, platform) pairs, and first-seen names shared by several ids.
WITH el AS (SELECT * FROM (SELECT page_num, pos,
    CASE WHEN json_type(row_json, '$."Data Source Id"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Data Source Id"') ELSE '' END AS "id",
    CASE WHEN json_type(row_json, '$."Data Source Name"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Data Source Name"') ELSE '' END AS "name",
    CASE WHEN json_type(row_json, '$."Data Source Platform"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Data Source Platform"') ELSE '' END AS "platform"
  FROM (SELECT DISTINCT page_num, pos, row_json FROM account_grid) raw
  WHERE json_valid(row_json) AND json_type(row_json) = 'OBJECT') WHERE id <> ''),
fs AS (SELECT id, arg_min(name, (page_num, pos)) AS name FROM el GROUP BY id)
SELECT 'id' AS kind, id AS subject, count(DISTINCT (name, platform)) AS variants FROM el GROUP BY id HAVING count(DISTINCT (name, platform)) > 1
UNION ALL
SELECT 'name', name, count(DISTINCT id) FROM fs WHERE name <> '' GROUP BY name HAVING count(DISTINCT id) > 1

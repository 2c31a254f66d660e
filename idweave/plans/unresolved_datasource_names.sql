-- Groups and roles whose datasource name is not the first-seen name of any account datasource.
WITH el AS (SELECT * FROM (SELECT page_num, pos,
    CASE WHEN json_type(row_json, '$."Data Source Id"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Data Source Id"') ELSE '' END AS "id",
    CASE WHEN json_type(row_json, '$."Data Source Name"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Data Source Name"') ELSE '' END AS "name",
    CASE WHEN json_type(row_json, '$."Data Source Platform"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Data Source Platform"') ELSE '' END AS "platform"
  FROM (SELECT DISTINCT page_num, pos, row_json FROM account_grid) raw
  WHERE json_valid(row_json) AND json_type(row_json) = 'OBJECT') WHERE id <> ''),
known AS (SELECT DISTINCT name FROM (SELECT id, arg_min(name, (page_num, pos)) AS name FROM el GROUP BY id) WHERE name <> ''),
ent AS (SELECT 'group' AS entity, ref, dsn FROM (SELECT page_num, pos,
    COALESCE(NULLIF(CASE WHEN json_type(row_json, '$."Group Id"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Group Id"') ELSE '' END, ''), NULLIF(CASE WHEN json_type(row_json, '$."Id"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Id"') ELSE '' END, ''), NULLIF(CASE WHEN json_type(row_json, '$."Group Name"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Group Name"') ELSE '' END, ''), '') AS "ref",
    CASE WHEN json_type(row_json, '$."Data Source Name"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Data Source Name"') ELSE '' END AS "dsn"
  FROM (SELECT DISTINCT page_num, pos, row_json FROM group_grid) raw
  WHERE json_valid(row_json) AND json_type(row_json) = 'OBJECT') WHERE ref <> ''
        UNION ALL SELECT 'role', ref, dsn FROM (SELECT page_num, pos,
    CASE WHEN json_type(row_json, '$."Id"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Id"') ELSE '' END AS "ref",
    CASE WHEN json_type(row_json, '$."Data Source Name"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Data Source Name"') ELSE '' END AS "dsn"
  FROM (SELECT DISTINCT page_num, pos, row_json FROM role_grid) raw
  WHERE json_valid(row_json) AND json_type(row_json) = 'OBJECT') WHERE ref <> '')
SELECT DISTINCT entity, ref, dsn AS datasource_name FROM ent WHERE dsn NOT IN (SELECT name FROM known)

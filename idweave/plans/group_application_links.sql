-- Groups linked to the application their datasource name resolves to.
WITH el AS (
  SELECT page_num, pos,
    CASE WHEN json_type(row_json, '$."Data Source Id"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Data Source Id"') ELSE '' END AS "ds_id",
    CASE WHEN json_type(row_json, '$."Data Source Name"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Data Source Name"') ELSE '' END AS "ds_name"
  FROM (SELECT page_num, pos, row_json FROM account_grid) raw
  WHERE json_valid(row_json) AND json_type(row_json) = 'OBJECT'
), ds AS (
  SELECT ds_id, arg_min(ds_name, (page_num, pos)) AS name, min((page_num, pos)) AS first_at FROM el WHERE ds_id <> '' GROUP BY ds_id
), idx AS (
  SELECT name, arg_max(ds_id, first_at) AS application_ref, count(*) AS id_count FROM ds WHERE name <> '' GROUP BY name
), g AS (
  SELECT page_num, pos,
    COALESCE(NULLIF(CASE WHEN json_type(row_json, '$."Group Id"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Group Id"') ELSE '' END, ''), NULLIF(CASE WHEN json_type(row_json, '$."Id"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Id"') ELSE '' END, ''), NULLIF(CASE WHEN json_type(row_json, '$."Group Name"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Group Name"') ELSE '' END, ''), '') AS "ref",
    CASE WHEN json_type(row_json, '$."Data Source Name"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Data Source Name"') ELSE '' END AS "dsn"
  FROM (SELECT page_num, pos, row_json FROM group_grid) raw
  WHERE json_valid(row_json) AND json_type(row_json) = 'OBJECT'
)
SELECT DISTINCT idx.application_ref, g.ref AS group_ref FROM g JOIN idx ON g.dsn = idx.name WHERE g.ref <> ''

-- One application per datasource id of the account feed, values of its first-arriving element.
WITH el AS (
  SELECT page_num, pos,
    CASE WHEN json_type(row_json, '$."Data Source Id"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Data Source Id"') ELSE '' END AS "ds_id",
    CASE WHEN json_type(row_json, '$."Data Source Name"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Data Source Name"') ELSE '' END AS "ds_name",
    CASE WHEN json_type(row_json, '$."Data Source Platform"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Data Source Platform"') ELSE '' END AS "ds_platform"
  FROM (SELECT DISTINCT page_num, pos, row_json FROM account_grid) raw
  WHERE json_valid(row_json) AND json_type(row_json) = 'OBJECT'
)
SELECT ds_id AS application_ref, arg_min(ds_name, (page_num, pos)) AS name,
       arg_min(ds_platform, (page_num, pos)) AS description,
       CAST(min((page_num, pos))[1] AS BIGINT) AS first_page, CAST(min((page_num, pos))[2] AS BIGINT) AS first_pos
FROM el WHERE ds_id <> ''
GROUP BY ds_id

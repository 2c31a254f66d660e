-- Live datastore account ids absent from the account grid.
WITH r AS (
  SELECT DISTINCT seq, id, COALESCE("dataSourceId", '') AS ds FROM datastore_records
  WHERE starts_with(type, 'principal.account') AND NOT COALESCE(tombstoned, false) AND id <> ''
), g AS (
  SELECT page_num, pos,
    COALESCE(NULLIF(CASE WHEN json_type(row_json, '$."Id"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Id"') ELSE '' END, ''), NULLIF(CASE WHEN json_type(row_json, '$."Email"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Email"') ELSE '' END, ''), '') AS "ref"
  FROM (SELECT page_num, pos, row_json FROM account_grid) raw
  WHERE json_valid(row_json) AND json_type(row_json) = 'OBJECT'
)
SELECT id AS account_ref, count(*) AS records, max(seq) AS last_seq, arg_max(ds, seq) AS datasource_id
FROM r WHERE id NOT IN (SELECT ref FROM g WHERE ref <> '') GROUP BY id

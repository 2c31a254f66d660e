-- Typed persons from each person ref's last-arriving owner element.
WITH el AS (
  SELECT page_num, pos,
    COALESCE(NULLIF(CASE WHEN json_type(row_json, '$."Identity Id"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Identity Id"') ELSE '' END, ''), NULLIF(CASE WHEN json_type(row_json, '$."Id"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Id"') ELSE '' END, ''), NULLIF(CASE WHEN json_type(row_json, '$."Identity Email"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Identity Email"') ELSE '' END, ''), NULLIF(CASE WHEN json_type(row_json, '$."Email"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Email"') ELSE '' END, ''), '') AS "ref",
    CASE WHEN json_type(row_json, '$."Identity Name"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Identity Name"') ELSE '' END AS "n",
    CASE WHEN json_type(row_json, '$."Identity Email"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Identity Email"') ELSE '' END AS "ie",
    CASE WHEN json_type(row_json, '$."Email"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Email"') ELSE '' END AS "e",
    CASE WHEN json_type(row_json, '$."Alt Email"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Alt Email"') ELSE '' END AS "alt",
    CASE WHEN json_type(row_json, '$."Phone"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Phone"') ELSE '' END AS "ph",
    CASE WHEN json_type(row_json, '$."Mobile Phone"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Mobile Phone"') ELSE '' END AS "mp"
  FROM (SELECT page_num, pos, row_json FROM owner_grid) raw
  WHERE json_valid(row_json) AND json_type(row_json) = 'OBJECT'
)
SELECT ref AS person_ref, n AS name, n AS display_name, NULLIF(COALESCE(NULLIF(ie, ''), e), '') AS primary_email,
       CASE WHEN alt <> '' THEN [alt] END AS alternate_emails, NULLIF(COALESCE(NULLIF(mp, ''), ph), '') AS primary_phone
FROM (SELECT *, row_number() OVER (PARTITION BY ref ORDER BY page_num DESC, pos DESC) AS rn FROM el WHERE ref <> '') WHERE rn = 1

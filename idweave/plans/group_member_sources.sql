-- Per group: members from datastore edges, from the membership grid, and in both.
WITH d AS (
  SELECT DISTINCT "from" AS g, "to" AS a FROM datastore_records
  WHERE starts_with(type, 'edge.membership') AND NOT COALESCE(tombstoned, false) AND "from" <> '' AND "to" <> ''
), el AS (
  SELECT page_num, pos,
    CASE WHEN json_type(row_json, '$."Group ID"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Group ID"') ELSE '' END AS "g",
    CASE WHEN json_type(row_json, '$."Account ID"') = 'VARCHAR' THEN json_extract_string(row_json, '$."Account ID"') ELSE '' END AS "a"
  FROM (SELECT page_num, pos, row_json FROM membership_grid) raw
  WHERE json_valid(row_json) AND json_type(row_json) = 'OBJECT'
), m AS (SELECT DISTINCT g, a FROM el WHERE g <> '' AND a <> ''),
p AS (
  SELECT COALESCE(d.g, m.g) AS g, d.a IS NOT NULL AS in_d, m.a IS NOT NULL AS in_m
  FROM d FULL OUTER JOIN m ON d.g = m.g AND d.a = m.a
)
SELECT g AS group_ref, count(*) FILTER (WHERE in_d) AS datastore_members, count(*) FILTER (WHERE in_m) AS grid_members,
       count(*) FILTER (WHERE in_d AND in_m) AS both
FROM p GROUP BY g

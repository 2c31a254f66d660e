-- Per exact record type: records, tombstoned, distinct ids and records with empty id (copies of a seq once).
WITH r AS (SELECT DISTINCT seq, COALESCE(id, '') AS id, COALESCE(type, '') AS type, COALESCE(tombstoned, false) AS t FROM datastore_records)
SELECT type, count(*) AS records, count(*) FILTER (WHERE t) AS tombstoned, count(DISTINCT id) AS ids,
       count(*) FILTER (WHERE id = '') AS empty_ids
FROM r GROUP BY type

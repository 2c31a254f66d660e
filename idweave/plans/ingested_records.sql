-- The ingested record table after all input is read: one row per seq.
SELECT seq, id, type, COALESCE(tombstoned, false) AS tombstoned, landed_at FROM (SELECT DISTINCT ON (seq) * FROM datastore_records WHERE TRUE ORDER BY seq) r

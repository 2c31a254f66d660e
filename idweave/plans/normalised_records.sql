-- Datastore records normalised: one row per seq, missing strings as '', missing tombstone false.
SELECT seq, COALESCE(id, '') AS id, COALESCE("from", '') AS from_ref, COALESCE("to", '') AS to_ref,
       COALESCE(dataSourceId, '') AS datasource_id, COALESCE(type, '') AS type,
       split_part(COALESCE(type, ''), '.', 1) AS type_root, entity, COALESCE(tombstoned, false) AS tombstoned, landed_at
FROM (SELECT DISTINCT ON (seq) * FROM datastore_records WHERE TRUE ORDER BY seq) r

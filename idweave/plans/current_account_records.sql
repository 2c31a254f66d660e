-- Current datastore state per account id: its greatest-seq record and record count.
WITH d AS (SELECT DISTINCT ON (seq) * FROM datastore_records WHERE starts_with(type, 'principal.account') AND id <> '' ORDER BY seq)
SELECT id, arg_max_null(type, seq) AS type, arg_max_null(COALESCE(dataSourceId, ''), seq) AS datasource_id, arg_max_null(entity, seq) AS entity,
       arg_max(COALESCE(tombstoned, false), seq) AS deleted, max(seq) AS last_seq, count(*) AS records
FROM d GROUP BY id

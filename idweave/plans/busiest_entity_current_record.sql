-- Current (greatest seq) record of the entity with the most records, ties by datasource id then id.
WITH d AS (SELECT DISTINCT ON (seq) * FROM datastore_records WHERE dataSourceId IS NOT NULL ORDER BY seq),
b AS (SELECT dataSourceId, id FROM d GROUP BY dataSourceId, id ORDER BY count(*) DESC, dataSourceId, id LIMIT 1)
SELECT d.seq, d.id, d.dataSourceId AS datasource_id, d.type, d.entity, COALESCE(d.tombstoned, false) AS tombstoned
FROM d JOIN b USING (dataSourceId, id) ORDER BY d.seq DESC LIMIT 1

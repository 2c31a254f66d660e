-- Per group: pairs whose greatest-seq membership record is live, and the greatest deciding seq.
WITH d AS (SELECT DISTINCT ON (seq) * FROM datastore_records WHERE starts_with(type, 'edge.membership') AND "from" <> '' AND "to" <> '' ORDER BY seq),
p AS (SELECT "from" AS g, "to" AS a, max(seq) AS s, arg_max(COALESCE(tombstoned, false), seq) AS dead FROM d GROUP BY 1, 2)
SELECT g AS group_ref, count(*) AS members, max(s) AS last_seq FROM p WHERE NOT dead GROUP BY g

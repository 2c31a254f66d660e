-- (group, account) pairs of live membership edges.
SELECT DISTINCT "from" AS group_ref, "to" AS account_ref FROM datastore_records
WHERE starts_with(type, 'edge.membership') AND NOT COALESCE(tombstoned, false) AND "from" <> '' AND "to" <> ''

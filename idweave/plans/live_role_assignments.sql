-- (account, role) pairs of live role edges; the edge runs from the role to the account.
SELECT DISTINCT "to" AS account_ref, "from" AS role_ref FROM datastore_records
WHERE starts_with(type, 'edge.role') AND NOT COALESCE(tombstoned, false) AND "from" <> '' AND "to" <> ''

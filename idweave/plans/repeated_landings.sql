-- Arrival keys carried by more than one landed row.
SELECT 'account_grid' AS table_name, page_num, pos, count(*) AS copies FROM account_grid GROUP BY page_num, pos HAVING count(*) > 1
UNION ALL SELECT 'group_grid', page_num, pos, count(*) FROM group_grid GROUP BY page_num, pos HAVING count(*) > 1
UNION ALL SELECT 'owner_grid', page_num, pos, count(*) FROM owner_grid GROUP BY page_num, pos HAVING count(*) > 1
UNION ALL SELECT 'role_grid', page_num, pos, count(*) FROM role_grid GROUP BY page_num, pos HAVING count(*) > 1
UNION ALL SELECT 'membership_grid', page_num, pos, count(*) FROM membership_grid GROUP BY page_num, pos HAVING count(*) > 1
UNION ALL SELECT 'owner_account_grid', page_num, pos, count(*) FROM owner_account_grid GROUP BY page_num, pos HAVING count(*) > 1
UNION ALL SELECT 'datastore_records', CAST(NULL AS BIGINT), seq, count(*) FROM datastore_records GROUP BY seq HAVING count(*) > 1

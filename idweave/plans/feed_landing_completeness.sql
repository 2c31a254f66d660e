-- Per grid feed: elements landed versus the greatest total the source reported.
SELECT *, valid_rows < reported_total AS incomplete FROM (
  SELECT 'account' AS feed, count(*) AS raw_rows,
         count(*) FILTER (WHERE json_valid(row_json) AND json_type(row_json) = 'OBJECT') AS valid_rows,
         count(DISTINCT page_num) AS pages, max(page_num) AS last_page, max(total_count) AS reported_total
  FROM (SELECT page_num, pos, any_value(row_json) AS row_json, max(total_count) AS total_count FROM account_grid GROUP BY page_num, pos)
  UNION ALL SELECT 'group' AS feed, count(*) AS raw_rows,
         count(*) FILTER (WHERE json_valid(row_json) AND json_type(row_json) = 'OBJECT') AS valid_rows,
         count(DISTINCT page_num) AS pages, max(page_num) AS last_page, max(total_count) AS reported_total
  FROM (SELECT page_num, pos, any_value(row_json) AS row_json, max(total_count) AS total_count FROM group_grid GROUP BY page_num, pos)
  UNION ALL SELECT 'owner' AS feed, count(*) AS raw_rows,
         count(*) FILTER (WHERE json_valid(row_json) AND json_type(row_json) = 'OBJECT') AS valid_rows,
         count(DISTINCT page_num) AS pages, max(page_num) AS last_page, max(total_count) AS reported_total
  FROM (SELECT page_num, pos, any_value(row_json) AS row_json, max(total_count) AS total_count FROM owner_grid GROUP BY page_num, pos)
  UNION ALL SELECT 'role' AS feed, count(*) AS raw_rows,
         count(*) FILTER (WHERE json_valid(row_json) AND json_type(row_json) = 'OBJECT') AS valid_rows,
         count(DISTINCT page_num) AS pages, max(page_num) AS last_page, max(total_count) AS reported_total
  FROM (SELECT page_num, pos, any_value(row_json) AS row_json, max(total_count) AS total_count FROM role_grid GROUP BY page_num, pos)
  UNION ALL SELECT 'membership' AS feed, count(*) AS raw_rows,
         count(*) FILTER (WHERE json_valid(row_json) AND json_type(row_json) = 'OBJECT') AS valid_rows,
         count(DISTINCT page_num) AS pages, max(page_num) AS last_page, max(total_count) AS reported_total
  FROM (SELECT page_num, pos, any_value(row_json) AS row_json, max(total_count) AS total_count FROM membership_grid GROUP BY page_num, pos)
  UNION ALL SELECT 'owner_account' AS feed, count(*) AS raw_rows,
         count(*) FILTER (WHERE json_valid(row_json) AND json_type(row_json) = 'OBJECT') AS valid_rows,
         count(DISTINCT page_num) AS pages, max(page_num) AS last_page, max(total_count) AS reported_total
  FROM (SELECT page_num, pos, any_value(row_json) AS row_json, max(total_count) AS total_count FROM owner_account_grid GROUP BY page_num, pos)
)

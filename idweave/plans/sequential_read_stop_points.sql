-- Where a sequential page reader stops on each feed, rows read up to it and landed pages beyond.
WITH e AS (
  SELECT * FROM (SELECT DISTINCT ON (page_num, pos) 'account' AS feed, page_num, pos, total_count, COALESCE(json_valid(row_json) AND json_type(row_json) = 'OBJECT', false) AS obj FROM account_grid ORDER BY page_num, pos)
  UNION ALL SELECT * FROM (SELECT DISTINCT ON (page_num, pos) 'group' AS feed, page_num, pos, total_count, COALESCE(json_valid(row_json) AND json_type(row_json) = 'OBJECT', false) AS obj FROM group_grid ORDER BY page_num, pos)
  UNION ALL SELECT * FROM (SELECT DISTINCT ON (page_num, pos) 'owner' AS feed, page_num, pos, total_count, COALESCE(json_valid(row_json) AND json_type(row_json) = 'OBJECT', false) AS obj FROM owner_grid ORDER BY page_num, pos)
  UNION ALL SELECT * FROM (SELECT DISTINCT ON (page_num, pos) 'role' AS feed, page_num, pos, total_count, COALESCE(json_valid(row_json) AND json_type(row_json) = 'OBJECT', false) AS obj FROM role_grid ORDER BY page_num, pos)
  UNION ALL SELECT * FROM (SELECT DISTINCT ON (page_num, pos) 'membership' AS feed, page_num, pos, total_count, COALESCE(json_valid(row_json) AND json_type(row_json) = 'OBJECT', false) AS obj FROM membership_grid ORDER BY page_num, pos)
  UNION ALL SELECT * FROM (SELECT DISTINCT ON (page_num, pos) 'owner_account' AS feed, page_num, pos, total_count, COALESCE(json_valid(row_json) AND json_type(row_json) = 'OBJECT', false) AS obj FROM owner_account_grid ORDER BY page_num, pos)
), p AS (
  SELECT feed, page_num, count(*) AS n, count(*) FILTER (WHERE obj) AS objs, max(total_count) AS total FROM e GROUP BY feed, page_num
), r AS (
  SELECT *, sum(objs) OVER (PARTITION BY feed ORDER BY page_num) AS objs_so_far, sum(n) OVER (PARTITION BY feed ORDER BY page_num) AS rows_so_far FROM p
), s AS (
  SELECT feed, COALESCE(min(page_num) FILTER (WHERE n < 1000 OR (total > 0 AND objs_so_far >= total)), max(page_num)) AS stop_page FROM r GROUP BY feed
)
SELECT s.feed, s.stop_page, CAST(max(r.rows_so_far) FILTER (WHERE r.page_num = s.stop_page) AS BIGINT) AS rows_read,
       count(*) FILTER (WHERE r.page_num > s.stop_page) AS pages_beyond
FROM s JOIN r USING (feed) GROUP BY s.feed, s.stop_page

-- Every grid feed's elements, one row per (feed, page_num, pos), with whether the element is a JSON object.
WITH g AS (
  SELECT * FROM (SELECT DISTINCT ON (page_num, pos) 'account' AS feed, page_num, pos, row_json, landed_at FROM account_grid ORDER BY page_num, pos)
  UNION ALL SELECT * FROM (SELECT DISTINCT ON (page_num, pos) 'group' AS feed, page_num, pos, row_json, landed_at FROM group_grid ORDER BY page_num, pos)
  UNION ALL SELECT * FROM (SELECT DISTINCT ON (page_num, pos) 'owner' AS feed, page_num, pos, row_json, landed_at FROM owner_grid ORDER BY page_num, pos)
  UNION ALL SELECT * FROM (SELECT DISTINCT ON (page_num, pos) 'role' AS feed, page_num, pos, row_json, landed_at FROM role_grid ORDER BY page_num, pos)
  UNION ALL SELECT * FROM (SELECT DISTINCT ON (page_num, pos) 'membership' AS feed, page_num, pos, row_json, landed_at FROM membership_grid ORDER BY page_num, pos)
  UNION ALL SELECT * FROM (SELECT DISTINCT ON (page_num, pos) 'owner_account' AS feed, page_num, pos, row_json, landed_at FROM owner_account_grid ORDER BY page_num, pos)
)
SELECT feed, page_num, pos, COALESCE(json_valid(row_json) AND json_type(row_json) = 'OBJECT', false) AS is_object,
       row_json, landed_at
FROM g

-- Each account's distinct timeline posts paged newest first (17 pages of 200) with the next cursor.
WITH d AS (SELECT DISTINCT "user".screen_name AS account, id FROM timeline_posts WHERE id IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY account ORDER BY id DESC) AS n FROM d),
p AS (SELECT account, CAST(ceil(n / 200) AS INTEGER) AS page, CAST(n - 200 * (ceil(n / 200) - 1) AS INTEGER) AS slot, id
      FROM n WHERE n <= 3400)
SELECT account, page, slot, id, min(id) OVER (PARTITION BY account, page) - 1 AS next_max_id FROM p

-- Every account's distinct posts up to a cursor, newest first, in pages of 200 with the cursor for the next request.
WITH posts AS (SELECT DISTINCT "user".screen_name AS account, id FROM timeline_posts
               WHERE "user".screen_name IS NOT NULL AND id <= 1356417780940799999),
numbered AS (SELECT *, row_number() OVER (PARTITION BY account ORDER BY id DESC) - 1 AS n FROM posts)
SELECT account, CAST(n // 200 + 1 AS INTEGER) AS page, CAST(n % 200 + 1 AS INTEGER) AS slot, id,
       min(id) OVER (PARTITION BY account, n // 200) - 1 AS next_max_id
FROM numbered

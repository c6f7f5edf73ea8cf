-- Per account, the longest runs of days with posts and of days without any.
WITH months(folder, num) AS (VALUES ('Jan', 1), ('Feb', 2), ('Mar', 3), ('Apr', 4), ('May', 5), ('Jun', 6),
    ('Jul', 7), ('Aug', 8), ('Sep', 9), ('Oct', 10), ('Nov', 11), ('Dec', 12),
    ('January', 1), ('February', 2), ('March', 3), ('April', 4), ('June', 6), ('July', 7),
    ('August', 8), ('September', 9), ('October', 10), ('November', 11), ('December', 12)),
period_pages AS (
  SELECT p.page_path, p.results,
         regexp_extract(p.page_path, '^(.*)-Posts-Data/([0-9]{4})/([^/]+)/([^/]+)$', 1) AS account,
         regexp_extract(p.page_path, '^(.*)-Posts-Data/([0-9]{4})/([^/]+)/([^/]+)$', 2) AS yr,
         regexp_extract(p.page_path, '^(.*)-Posts-Data/([0-9]{4})/([^/]+)/([^/]+)$', 3) AS folder
  FROM archive_pages p
  WHERE regexp_matches(p.page_path, '^(.*)-Posts-Data/([0-9]{4})/([^/]+)/([^/]+)$')),
archive AS (
  SELECT account, yr || '-' || lpad(CAST(m.num AS VARCHAR), 2, '0') AS period, CAST(yr AS INTEGER) AS year,
         folder AS month_folder, page_path, unnest(results) AS r
  FROM period_pages JOIN months m USING (folder)),
archive_posts AS (
  SELECT account, period, year, month_folder, page_path, r.id AS id, r.text AS text,
         try_strptime(r.created_at, '%a %b %d %H:%M:%S +0000 %Y') AS created_at,
         r.user.screen_name AS author, r.in_reply_to_screen_name AS reply_to,
         r.retweet_count AS retweet_count, r.favorite_count AS favorite_count, r.reply_count AS reply_count,
         r.retweeted_status IS NOT NULL AS is_retweet
  FROM archive),
timeline AS (
  SELECT "user".screen_name AS account, id, text, make_timestamp(created_at * 1000) AS created_at,
         "user".screen_name AS author, in_reply_to_screen_name AS reply_to,
         retweet_count, favorite_count, CAST(NULL AS BIGINT) AS reply_count,
         retweeted_status IS NOT NULL AS is_retweet
  FROM timeline_posts),
stored AS (
  SELECT 'archive' AS source, account, id, text, created_at, author, reply_to, retweet_count, favorite_count,
         reply_count, is_retweet FROM archive_posts
  UNION ALL
  SELECT 'timeline', account, id, text, created_at, author, reply_to, retweet_count, favorite_count,
         reply_count, is_retweet FROM timeline),
originals AS (SELECT * FROM stored WHERE NOT is_retweet AND created_at IS NOT NULL),
dated AS (SELECT account, id, CAST(created_at AS DATE) AS day FROM stored WHERE id IS NOT NULL AND created_at IS NOT NULL),
days AS (SELECT a.account, CAST(d AS DATE) AS day, EXISTS (SELECT 1 FROM dated p WHERE p.account = a.account AND p.day = CAST(d AS DATE)) AS has_posts
         FROM accounts a, generate_series(DATE '2019-01-01', DATE '2020-11-30', INTERVAL 1 DAY) AS s(d)),
changes AS (SELECT *, CASE WHEN lag(has_posts) OVER (PARTITION BY account ORDER BY day) = has_posts THEN 0 ELSE 1 END AS new FROM days),
runs AS (SELECT *, sum(new) OVER (PARTITION BY account ORDER BY day) AS run FROM changes)
SELECT r.account, min(r.day) AS from_day, max(r.day) AS to_day, CAST(count(DISTINCT r.day) AS INTEGER) AS days, r.has_posts, count(DISTINCT p.id) AS posts
FROM runs r LEFT JOIN dated p ON p.account = r.account AND p.day = r.day GROUP BY r.account, r.run, r.has_posts

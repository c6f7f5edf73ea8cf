-- Mean errors of the least-squares projection over past months, beside repeating the last mean.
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
monthly AS (SELECT account, (year(created_at) - 2019) * 12 + month(created_at) - 1 AS x, avg(retweet_count) AS retweet_count,
                   avg(favorite_count) AS favorite_count, avg(reply_count) AS reply_count FROM originals GROUP BY ALL),
long AS (SELECT account, x, 'retweet_count' AS metric, retweet_count AS y FROM monthly UNION ALL
         SELECT account, x, 'favorite_count', favorite_count FROM monthly UNION ALL SELECT account, x, 'reply_count', reply_count FROM monthly),
known AS (SELECT * FROM long WHERE y IS NOT NULL),
fits AS (SELECT a.account, a.metric, a.x, any_value(a.y) AS y, regr_slope(b.y, b.x) AS slope, regr_intercept(b.y, b.x) AS intercept
         FROM known a JOIN known b ON b.account IS NOT DISTINCT FROM a.account AND b.metric = a.metric AND b.x <= a.x
         GROUP BY a.account, a.metric, a.x HAVING count(*) >= 2)
SELECT f.account, f.metric, CAST(h AS INTEGER) AS horizon, count(*) AS tests,
       avg(abs(intercept + slope * (f.x + h) - k.y)) AS line_error, avg(abs(f.y - k.y)) AS naive_error
FROM fits f, range(1, 3) AS r(h), known k
WHERE k.account IS NOT DISTINCT FROM f.account AND k.metric = f.metric AND k.x = f.x + h
GROUP BY f.account, f.metric, h

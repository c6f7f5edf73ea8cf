-- Least-squares projection of monthly original-post means two months past each account's last month.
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
monthly AS (SELECT account, (year(created_at) - 2019) * 12 + month(created_at) - 1 AS x,
                   avg(retweet_count) AS rt, avg(favorite_count) AS fav, avg(reply_count) AS rep
            FROM originals GROUP BY ALL),
fit AS (SELECT account, max(x) AS last_x,
               regr_slope(rt, x) AS rt_b, regr_intercept(rt, x) AS rt_a, count(rt) AS rt_n, max(CASE WHEN rt IS NOT NULL THEN x END) - min(CASE WHEN rt IS NOT NULL THEN x END) AS rt_span,
               regr_slope(fav, x) AS fav_b, regr_intercept(fav, x) AS fav_a, count(fav) AS fav_n, max(CASE WHEN fav IS NOT NULL THEN x END) - min(CASE WHEN fav IS NOT NULL THEN x END) AS fav_span,
               regr_slope(rep, x) AS rep_b, regr_intercept(rep, x) AS rep_a, count(rep) AS rep_n, max(CASE WHEN rep IS NOT NULL THEN x END) - min(CASE WHEN rep IS NOT NULL THEN x END) AS rep_span
        FROM monthly GROUP BY account)
SELECT account, strftime(DATE '2019-01-01' + to_months(CAST(last_x + s AS INTEGER)), '%Y-%m') AS month,
       CASE WHEN rt_n >= 2 AND rt_span > 0 THEN rt_a + rt_b * (last_x + s) END AS retweet_proj,
       CASE WHEN fav_n >= 2 AND fav_span > 0 THEN fav_a + fav_b * (last_x + s) END AS favorite_proj,
       CASE WHEN rep_n >= 2 AND rep_span > 0 THEN rep_a + rep_b * (last_x + s) END AS reply_proj
FROM fit, range(1, 3) AS r(s)

-- The three counters of every archive post with account and folder period.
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
  FROM archive)
SELECT account, period, retweet_count, favorite_count, reply_count FROM archive_posts

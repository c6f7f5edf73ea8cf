-- Mean (half up, 2 places), max and min of each counter over fully engaged archive posts per
-- account and folder month; retweets beyond the 32-bit range read back as null.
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
staged AS (SELECT account, period, TRY_CAST(retweet_count AS INTEGER) AS retweet_count, favorite_count, reply_count
           FROM archive_posts),
flagged AS (SELECT *, coalesce(retweet_count > 0, false) AND coalesce(favorite_count > 0, false) AND coalesce(reply_count > 0, false) AS ok FROM staged)
SELECT account, period,
       CAST((200 * sum(CASE WHEN ok THEN retweet_count END) + count(CASE WHEN ok THEN retweet_count END)) // (2 * nullif(count(CASE WHEN ok THEN retweet_count END), 0)) AS DOUBLE) / 100 AS retweet_avg, CAST(max(CASE WHEN ok THEN retweet_count END) AS INTEGER) AS retweet_max, CAST(min(CASE WHEN ok THEN retweet_count END) AS INTEGER) AS retweet_min,
       CAST((200 * sum(CASE WHEN ok THEN favorite_count END) + count(CASE WHEN ok THEN favorite_count END)) // (2 * nullif(count(CASE WHEN ok THEN favorite_count END), 0)) AS DOUBLE) / 100 AS favorite_avg, CAST(max(CASE WHEN ok THEN favorite_count END) AS BIGINT) AS favorite_max, CAST(min(CASE WHEN ok THEN favorite_count END) AS BIGINT) AS favorite_min,
       CAST((200 * sum(CASE WHEN ok THEN reply_count END) + count(CASE WHEN ok THEN reply_count END)) // (2 * nullif(count(CASE WHEN ok THEN reply_count END), 0)) AS DOUBLE) / 100 AS reply_avg, CAST(max(CASE WHEN ok THEN reply_count END) AS BIGINT) AS reply_max, CAST(min(CASE WHEN ok THEN reply_count END) AS BIGINT) AS reply_min
FROM flagged GROUP BY ALL

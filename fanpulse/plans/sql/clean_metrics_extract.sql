-- Extract rows with account and period from the path and strictly cast counters.
WITH months_full(folder, num) AS (VALUES ('January', 1), ('February', 2), ('March', 3), ('April', 4),
    ('May', 5), ('June', 6), ('July', 7), ('August', 8), ('September', 9), ('October', 10), ('November', 11),
    ('December', 12)),
extract AS (
  SELECT file_path, retweet_count AS rt_raw, favorite_count AS fav_raw, reply_count AS rep_raw,
         regexp_extract(file_path, '(^|/)extract/([^/]+)/([0-9]{4})-([A-Za-z]+)/', 2) AS account,
         regexp_extract(file_path, '(^|/)extract/([^/]+)/([0-9]{4})-([A-Za-z]+)/', 3) AS yr,
         regexp_extract(file_path, '(^|/)extract/([^/]+)/([0-9]{4})-([A-Za-z]+)/', 4) AS folder
  FROM metrics_extract),
typed AS (
  SELECT file_path, CASE WHEN account <> '' THEN account END AS account,
         CASE WHEN m.num IS NOT NULL THEN yr || '-' || lpad(CAST(m.num AS VARCHAR), 2, '0') END AS period,
         rt_raw, fav_raw, rep_raw, CASE WHEN regexp_matches(rt_raw, '^[ \t\n\x0B\f\r]*[+-]?[0-9]+[ \t\n\x0B\f\r]*$') THEN TRY_CAST(trim(rt_raw, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) END AS retweet_count, CASE WHEN regexp_matches(fav_raw, '^[ \t\n\x0B\f\r]*[+-]?[0-9]+[ \t\n\x0B\f\r]*$') THEN TRY_CAST(trim(fav_raw, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) END AS favorite_count, CASE WHEN regexp_matches(rep_raw, '^[ \t\n\x0B\f\r]*[+-]?[0-9]+[ \t\n\x0B\f\r]*$') THEN TRY_CAST(trim(rep_raw, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) END AS reply_count
  FROM extract LEFT JOIN months_full m USING (folder))
SELECT file_path, account, period, retweet_count, favorite_count, reply_count FROM typed

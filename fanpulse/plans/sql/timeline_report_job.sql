-- Daily and monthly statistics of original timeline posts per account.
WITH t AS (SELECT "user".screen_name AS account, make_timestamp(created_at * 1000) AS ts, favorite_count, retweet_count
           FROM timeline_posts WHERE retweeted_status IS NULL)
SELECT account, 'day' AS grain, strftime(ts, '%Y-%m-%d') AS date, count(*) AS tweet_count, CAST(sum(favorite_count) AS BIGINT) AS fav_sum, CAST((200 * sum(favorite_count) + count(favorite_count)) // (2 * nullif(count(favorite_count), 0)) AS DOUBLE) / 100 AS fav_avg,
       CAST(sum(retweet_count) AS BIGINT) AS retweet_sum, CAST((200 * sum(retweet_count) + count(retweet_count)) // (2 * nullif(count(retweet_count), 0)) AS DOUBLE) / 100 AS retweet_avg FROM t GROUP BY ALL
UNION ALL
SELECT account, 'month' AS grain, strftime(ts, '%Y-%m') AS date, count(*) AS tweet_count, CAST(sum(favorite_count) AS BIGINT) AS fav_sum, CAST((200 * sum(favorite_count) + count(favorite_count)) // (2 * nullif(count(favorite_count), 0)) AS DOUBLE) / 100 AS fav_avg,
       CAST(sum(retweet_count) AS BIGINT) AS retweet_sum, CAST((200 * sum(retweet_count) + count(retweet_count)) // (2 * nullif(count(retweet_count), 0)) AS DOUBLE) / 100 AS retweet_avg FROM t GROUP BY ALL

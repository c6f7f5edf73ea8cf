-- Timeline rows as exported: epoch-millisecond time, retweeted id and screen name.
SELECT id, created_at AS created_ms, text, retweet_count, favorite_count, retweeted_status.id AS retweeted_id,
       "user".screen_name AS screen_name
FROM timeline_posts

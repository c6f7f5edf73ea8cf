-- Timeline rows as read back from their page files.
SELECT source_file, id, created_at AS created_ms, text, "user".screen_name AS screen_name, in_reply_to_screen_name,
       retweet_count, favorite_count, retweeted_status.id AS retweeted_id
FROM timeline_posts

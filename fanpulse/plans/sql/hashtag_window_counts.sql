-- Every hashtag in every 60-second window sliding by one second (event time).
WITH tags AS (SELECT created_at, unnest(list_filter(regexp_split_to_array(text, '[ \t\n\x0B\f\r]'), lambda t: starts_with(t, '#'))) AS hashtag
         FROM statuses),
win AS (SELECT date_trunc('second', created_at) - to_seconds(k) AS window_start, hashtag
        FROM tags, range(0, 60) AS r(k)),
counts AS (SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, hashtag, count(*) AS count
           FROM win GROUP BY ALL)
SELECT * FROM counts

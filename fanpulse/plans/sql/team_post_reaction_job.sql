-- For every post sent by a team: posts addressed to the team in the ten minutes before and after it.
WITH lines AS (SELECT data.id AS id, try_cast(data.created_at AS TIMESTAMPTZ) AS t, matching_rules
               FROM stream_envelopes WHERE data.id IS NOT NULL),
posts AS (SELECT id, min(t) AS t FROM lines GROUP BY id HAVING min(t) IS NOT NULL),
tags AS (SELECT DISTINCT id, t.tag FROM (SELECT id, unnest(matching_rules) AS t FROM lines)),
sent AS (SELECT id, substr(tag, 5) AS team, t FROM tags JOIN posts USING (id) WHERE starts_with(tag, 'From')),
addressed AS (SELECT substr(tag, 3) AS team, t FROM tags JOIN posts USING (id) WHERE starts_with(tag, 'To'))
SELECT s.id, s.team, s.t AS posted_at,
       count(*) FILTER (WHERE a.t >= s.t - INTERVAL 10 MINUTE AND a.t < s.t) AS addressed_before,
       count(*) FILTER (WHERE a.t > s.t AND a.t <= s.t + INTERVAL 10 MINUTE) AS addressed_after
FROM sent s LEFT JOIN addressed a ON a.team = s.team GROUP BY s.id, s.team, s.t

-- For every two teams: authors who addressed each, and both.
WITH fans AS (SELECT DISTINCT data.author_id AS fan, substr(r.tag, 3) AS team
              FROM (SELECT data, unnest(matching_rules) AS r FROM stream_envelopes)
              WHERE data.author_id IS NOT NULL AND starts_with(r.tag, 'To')),
sizes AS (SELECT team, count(*) AS n FROM fans GROUP BY team)
SELECT a.team AS team_a, b.team AS team_b, any_value(x.n) AS fans_a, any_value(y.n) AS fans_b, count(*) AS shared_fans
FROM fans a JOIN fans b ON a.fan = b.fan AND a.team < b.team JOIN sizes x ON x.team = a.team JOIN sizes y ON y.team = b.team
GROUP BY a.team, b.team

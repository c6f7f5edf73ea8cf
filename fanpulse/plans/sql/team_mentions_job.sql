-- Tokens equal to a lower-cased team alias, per team, and the no-mention bucket.
WITH txt AS (SELECT lower(text) AS t FROM statuses),
trimmed AS (SELECT t, regexp_replace(t, '[ \t\n\x0B\f\r]+$', '') AS s FROM txt),
toks AS (SELECT unnest(CASE WHEN t <> '' AND s = '' THEN [] ELSE regexp_split_to_array(s, '[ \t\n\x0B\f\r]') END) AS token FROM trimmed),
aliases AS (SELECT DISTINCT lower(alias) AS token, team FROM team_aliases)
SELECT coalesce(a.team, 'no team mention') AS team, count(*) AS count
FROM toks LEFT JOIN aliases a USING (token) GROUP BY ALL

-- The twenty rule tags with most matched lines.
WITH t AS (SELECT unnest(matching_rules).tag AS tag FROM stream_envelopes WHERE matching_rules IS NOT NULL),
c AS (SELECT tag, count(*) AS count FROM t GROUP BY tag)
SELECT CAST(row_number() OVER (ORDER BY count DESC, tag) AS INTEGER) AS rank, tag, count
FROM c ORDER BY count DESC, tag LIMIT 20

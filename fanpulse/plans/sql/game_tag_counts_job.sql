-- Matched lines per rule tag over the whole capture.
WITH t AS (SELECT unnest(matching_rules).tag AS tag FROM stream_envelopes WHERE matching_rules IS NOT NULL)
SELECT tag, count(*) AS count FROM t GROUP BY tag

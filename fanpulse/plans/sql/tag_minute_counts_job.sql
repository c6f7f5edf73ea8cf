-- Lines whose first rule tag is ToOttersFootball, per clock minute.
SELECT CASE WHEN strpos(data.created_at, 'T') > 0 THEN substr(data.created_at, strpos(data.created_at, 'T') + 1, 5) END AS minute, count(*) AS count
FROM stream_envelopes WHERE data IS NOT NULL AND len(matching_rules) > 0
  AND matching_rules[1].tag = 'ToOttersFootball' GROUP BY ALL

-- Canonical post rows of the capture lines.
SELECT TRY_CAST(data.id AS BIGINT) AS id, 'stream' AS source,
       list_filter(includes.users, lambda u: u.id = data.author_id)[1].username AS author,
       try_cast(data.created_at AS TIMESTAMPTZ) AS created_at, data.text AS text,
       coalesce(list_transform(matching_rules, lambda r: r.tag), []) AS tags
FROM stream_envelopes WHERE data IS NOT NULL

-- Flat rows of the capture lines that carry a post.
SELECT landed_file, line, data.id AS id, data.author_id AS author_id, try_cast(data.created_at AS TIMESTAMPTZ) AS created_at,
       data.text AS text,
       list_filter(includes.users, lambda u: u.id = data.author_id)[1].username AS username,
       coalesce(list_transform(matching_rules, lambda r: r.tag), []) AS tags
FROM stream_envelopes WHERE data IS NOT NULL

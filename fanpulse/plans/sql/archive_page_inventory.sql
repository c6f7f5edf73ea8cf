-- Every stored archive page with account, folder period, copy flag and post count.
WITH months(folder, num) AS (VALUES ('Jan', 1), ('Feb', 2), ('Mar', 3), ('Apr', 4), ('May', 5), ('Jun', 6),
    ('Jul', 7), ('Aug', 8), ('Sep', 9), ('Oct', 10), ('Nov', 11), ('Dec', 12),
    ('January', 1), ('February', 2), ('March', 3), ('April', 4), ('June', 6), ('July', 7),
    ('August', 8), ('September', 9), ('October', 10), ('November', 11), ('December', 12)),
p AS (
  SELECT page_path, results, request_parameters,
         regexp_extract(page_path, '^(.*?)-Posts-Data(/|$)', 1) AS account,
         regexp_matches(page_path, '^(.*?)-Posts-Data(/|$)') AS has_account,
         regexp_extract(page_path, '^(.*)-Posts-Data/([0-9]{4})/([^/]+)/([^/]+)$', 2) AS yr,
         regexp_extract(page_path, '^(.*)-Posts-Data/([0-9]{4})/([^/]+)/([^/]+)$', 3) AS folder,
         regexp_matches(page_path, '^(.*)-Posts-Data/([0-9]{4})/([^/]+)/([^/]+)$') AS is_period_path
  FROM archive_pages)
SELECT page_path, CASE WHEN has_account THEN account END AS account,
       CASE WHEN is_period_path AND m.num IS NOT NULL THEN yr || '-' || lpad(CAST(m.num AS VARCHAR), 2, '0') END AS period,
       NOT coalesce(is_period_path AND m.num IS NOT NULL, false) AS is_copy,
       CAST(len(results) AS INTEGER) AS posts,
       request_parameters.fromDate AS from_date, request_parameters.toDate AS to_date
FROM p LEFT JOIN months m USING (folder)

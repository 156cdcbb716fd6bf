-- Non-empty manifest lines of the 2025 crawls, with their ordinal.
SELECT i.crawl_id, w.line_no,
       CAST(row_number() OVER (PARTITION BY i.crawl_id ORDER BY w.line_no) - 1 AS BIGINT) AS ordinal,
       w.line
FROM wat_paths w
JOIN crawl_ids i ON w.manifest_path = 'crawl-data/' || i.crawl_id || '/wat.paths.gz'
WHERE w.line <> ''

-- Per listed archive of the 2025 crawls: arrival and record, error and page counts.
WITH per_archive AS (
    SELECT wat_path, count(*) AS records,
           count(*) FILTER (WHERE warc_type = 'metadata') AS metadata_records,
           count(*) FILTER (WHERE warc_type = 'metadata' AND NOT json_valid(payload)) AS bad_records
    FROM scan_wat GROUP BY wat_path
),
pages AS (SELECT wat_path, count(*) AS page_rows FROM extract_pages GROUP BY wat_path)
SELECT l.crawl_id, l.line AS wat_path, a.wat_path IS NOT NULL AS arrived,
       coalesce(a.records, 0) AS records, coalesce(a.metadata_records, 0) AS metadata_records,
       coalesce(a.bad_records, 0) AS bad_records, coalesce(p.page_rows, 0) AS page_rows
FROM manifest_lines l
LEFT JOIN per_archive a ON a.wat_path = l.line
LEFT JOIN pages p ON p.wat_path = l.line

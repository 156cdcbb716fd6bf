-- Metadata records per crawl and capture day, and those whose target carries the token.
SELECT regexp_extract(wat_path, 'crawl-data/([^/]+)', 1) AS crawl_id, CAST(warc_date AS DATE) AS capture_date,
       count(*) AS records, count(*) FILTER (WHERE contains(target_uri, '.au')) AS token_records
FROM scan_wat WHERE warc_type = 'metadata' GROUP BY 1, 2

-- Per archive (listed or not): records, metadata records, unparsable metadata and page rows.
WITH pages AS (SELECT wat_path, count(*) AS page_rows FROM extract_pages GROUP BY wat_path)
SELECT s.wat_path, count(*) AS records,
       count(*) FILTER (WHERE warc_type = 'metadata') AS metadata_records,
       count(*) FILTER (WHERE warc_type = 'metadata' AND NOT json_valid(payload)) AS bad_records,
       coalesce(any_value(p.page_rows), 0) AS page_rows
FROM scan_wat s LEFT JOIN pages p ON p.wat_path = s.wat_path
GROUP BY s.wat_path

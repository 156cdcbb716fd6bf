-- Metadata records captured more than ten days before the Monday of their crawl's ISO week.
WITH dated AS (
    SELECT wat_path, record_no, regexp_extract(wat_path, 'crawl-data/([^/]+)', 1) AS crawl_id,
           target_uri, CAST(warc_date AS DATE) AS capture_date
    FROM scan_wat WHERE warc_type = 'metadata'
),
weeks AS (
    SELECT *, make_date(CAST(regexp_extract(crawl_id, 'CC-MAIN-([0-9]{4})-', 1) AS INTEGER), 1, 4) AS jan4,
           CAST(regexp_extract(crawl_id, 'CC-MAIN-[0-9]{4}-([0-9]+)', 1) AS INTEGER) AS week
    FROM dated
)
SELECT wat_path, record_no, crawl_id, target_uri, capture_date,
       CAST(date_diff('day', capture_date,
                      jan4 - CAST(isodow(jan4) - 1 AS INTEGER) + CAST((week - 1) * 7 AS INTEGER)) AS INTEGER)
           AS days_before
FROM weeks
WHERE date_diff('day', capture_date, jan4 - CAST(isodow(jan4) - 1 AS INTEGER) + CAST((week - 1) * 7 AS INTEGER)) > 10

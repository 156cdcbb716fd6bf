-- Businesses present in one crawl of 2025 and absent in the one before, or the reverse.
WITH records AS (SELECT *, regexp_extract(wat_path, 'crawl-data/([^/]+)', 1) AS crawl_id FROM extract_pages),
crawls AS (
    SELECT crawl_id, row_number() OVER (ORDER BY crawl_id) AS place
    FROM (SELECT DISTINCT regexp_extract(wat_path, 'crawl-data/([^/]+)', 1) AS crawl_id FROM wat_records)
    WHERE regexp_full_match(crawl_id, 'CC-MAIN-2025-[0-9]+')
),
present AS (
    SELECT DISTINCT place, abn
    FROM records JOIN crawls USING (crawl_id)
    JOIN staged_entities e ON lower(trim(e.entity_name, ' ')) = lower(trim(records.company_name, ' '))
    WHERE regexp_matches(records.url, '^https?://.*\..+', 'is')
      AND length(regexp_extract(records.url, '^.*?://([^/]*)', 1, 's')) <= 253
      AND NOT regexp_matches(regexp_extract(records.url, '^.*?://([^/]*)', 1, 's'), '[^A-Za-z0-9.-]')
      AND NOT regexp_matches(records.industry, '[^A-Za-z0-9 -]')
)
SELECT crawl_id, abn, 'gained' AS change
FROM present p JOIN crawls USING (place)
WHERE NOT EXISTS (SELECT 1 FROM present q WHERE q.abn = p.abn AND q.place = p.place - 1)
UNION ALL
SELECT crawl_id, abn, 'lost'
FROM present p JOIN crawls ON crawls.place = p.place + 1
WHERE NOT EXISTS (SELECT 1 FROM present q WHERE q.abn = p.abn AND q.place = p.place + 1)

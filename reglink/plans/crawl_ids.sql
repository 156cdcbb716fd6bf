-- Distinct 2025 crawl ids in the catalog text, ascending.
SELECT DISTINCT unnest(regexp_extract_all(line, 'CC-MAIN-2025-[0-9]+')) AS crawl_id
FROM crawl_catalog ORDER BY crawl_id

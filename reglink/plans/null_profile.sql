-- NULL and empty-string counts per raw column.
SELECT 'register_entities' AS table_name, 'abn' AS column_name, count(*) FILTER (WHERE abn IS NULL) AS nulls, count(*) FILTER (WHERE abn = '') AS empties, count(*) AS total FROM register_entities
UNION ALL
SELECT 'register_entities' AS table_name, 'entity_name' AS column_name, count(*) FILTER (WHERE entity_name IS NULL) AS nulls, count(*) FILTER (WHERE entity_name = '') AS empties, count(*) AS total FROM register_entities
UNION ALL
SELECT 'register_entities' AS table_name, 'entity_type' AS column_name, count(*) FILTER (WHERE entity_type IS NULL) AS nulls, count(*) FILTER (WHERE entity_type = '') AS empties, count(*) AS total FROM register_entities
UNION ALL
SELECT 'register_entities' AS table_name, 'entity_status' AS column_name, count(*) FILTER (WHERE entity_status IS NULL) AS nulls, count(*) FILTER (WHERE entity_status = '') AS empties, count(*) AS total FROM register_entities
UNION ALL
SELECT 'register_entities' AS table_name, 'entity_address' AS column_name, count(*) FILTER (WHERE entity_address IS NULL) AS nulls, count(*) FILTER (WHERE entity_address = '') AS empties, count(*) AS total FROM register_entities
UNION ALL
SELECT 'register_entities' AS table_name, 'entity_postcode' AS column_name, count(*) FILTER (WHERE entity_postcode IS NULL) AS nulls, count(*) FILTER (WHERE entity_postcode = '') AS empties, count(*) AS total FROM register_entities
UNION ALL
SELECT 'register_entities' AS table_name, 'entity_state' AS column_name, count(*) FILTER (WHERE entity_state IS NULL) AS nulls, count(*) FILTER (WHERE entity_state = '') AS empties, count(*) AS total FROM register_entities
UNION ALL
SELECT 'register_entities' AS table_name, 'entity_start_date' AS column_name, count(*) FILTER (WHERE entity_start_date IS NULL) AS nulls, count(*) FILTER (WHERE entity_start_date = '') AS empties, count(*) AS total FROM register_entities
UNION ALL
SELECT 'register_entities', 'ingested_at', count(*) FILTER (WHERE ingested_at IS NULL), 0, count(*) FROM register_entities
UNION ALL
SELECT 'crawl_companies', 'url', count(*) FILTER (WHERE url IS NULL), count(*) FILTER (WHERE url = ''), count(*) FROM crawl_companies
UNION ALL
SELECT 'crawl_companies', 'company_name', count(*) FILTER (WHERE company_name IS NULL), count(*) FILTER (WHERE company_name = ''), count(*) FROM crawl_companies
UNION ALL
SELECT 'crawl_companies', 'industry', count(*) FILTER (WHERE industry IS NULL), count(*) FILTER (WHERE industry = ''), count(*) FROM crawl_companies
UNION ALL
SELECT 'crawl_companies', 'ingested_at', count(*) FILTER (WHERE ingested_at IS NULL), 0, count(*) FROM crawl_companies

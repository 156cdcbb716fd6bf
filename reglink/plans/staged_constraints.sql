-- Key, not-null, unique and check constraints of the staged tables.
SELECT 'stage_pages' AS model, 'primary_key' AS constraint_name, 'auto_id' AS columns,
       (SELECT count(*) FROM (SELECT auto_id FROM staged_pages WHERE auto_id IS NOT NULL GROUP BY auto_id HAVING count(*) > 1) d)
       + (SELECT count(*) FROM staged_pages WHERE auto_id IS NULL) AS violations
UNION ALL SELECT 'stage_pages', 'not_null', 'url', count(*) FILTER (WHERE url IS NULL) FROM staged_pages
UNION ALL SELECT 'stage_pages', 'not_null', 'company_name', count(*) FILTER (WHERE company_name IS NULL) FROM staged_pages
UNION ALL SELECT 'stage_pages', 'unique', 'url_normalized,company_name_normalized', count(*) FROM (
    SELECT 1 FROM staged_pages GROUP BY url_normalized, company_name_normalized HAVING count(*) > 1) d
UNION ALL SELECT 'stage_entities', 'primary_key', 'auto_id',
       (SELECT count(*) FROM (SELECT auto_id FROM staged_entities WHERE auto_id IS NOT NULL GROUP BY auto_id HAVING count(*) > 1) d)
       + (SELECT count(*) FROM staged_entities WHERE auto_id IS NULL)
UNION ALL SELECT 'stage_entities', 'not_null', 'abn', count(*) FILTER (WHERE abn IS NULL) FROM staged_entities
UNION ALL SELECT 'stage_entities', 'not_null', 'entity_name', count(*) FILTER (WHERE entity_name IS NULL) FROM staged_entities
UNION ALL SELECT 'stage_entities', 'check', 'entity_status', count(*) FILTER (WHERE entity_status NOT IN ('ACT', 'CAN')) FROM staged_entities
UNION ALL SELECT 'stage_entities', 'check', 'entity_postcode', count(*) FILTER (WHERE length(entity_postcode) <> 4) FROM staged_entities
UNION ALL SELECT 'stage_entities', 'not_null', 'entity_start_date', count(*) FILTER (WHERE entity_start_date IS NULL) FROM staged_entities
UNION ALL SELECT 'stage_entities', 'check', 'entity_start_date',
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(entity_start_date, '[0-9]{8}')
              THEN try_strptime(entity_start_date, '%Y%m%d')
         WHEN regexp_full_match(entity_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(entity_start_date, '%Y-%m-%d') END) IS NULL OR (CASE WHEN regexp_full_match(entity_start_date, '[0-9]{8}')
              THEN try_strptime(entity_start_date, '%Y%m%d')
         WHEN regexp_full_match(entity_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(entity_start_date, '%Y-%m-%d') END) > TIMESTAMP '2025-06-01 00:00:00') FROM staged_entities
UNION ALL SELECT 'stage_entities', 'unique', 'abn,entity_name_normalized', count(*) FROM (
    SELECT 1 FROM staged_entities GROUP BY abn, lower(trim(entity_name, ' ')) HAVING count(*) > 1) d

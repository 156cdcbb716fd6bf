-- Per entity_type: ABNs, ABNs with an exact web match, and the share.
WITH present AS (SELECT DISTINCT abn, entity_type FROM company_dimension)
SELECT e.entity_type, count(DISTINCT e.abn) AS entities,
       count(DISTINCT CASE WHEN p.abn IS NOT NULL THEN e.abn END) AS with_presence,
       CAST(count(DISTINCT CASE WHEN p.abn IS NOT NULL THEN e.abn END) AS DOUBLE)
           / count(DISTINCT e.abn) AS share
FROM staged_entities e
LEFT JOIN present p ON p.abn = e.abn AND p.entity_type IS NOT DISTINCT FROM e.entity_type
GROUP BY e.entity_type

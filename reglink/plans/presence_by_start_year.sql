-- Per year the current status began: ABNs, ABNs with web presence, and the share.
WITH present AS (SELECT DISTINCT abn, entity_start_date FROM company_dimension),
dated AS (SELECT *, CAST(year(CASE WHEN regexp_full_match(entity_start_date, '[0-9]{8}')
              THEN try_strptime(entity_start_date, '%Y%m%d')
         WHEN regexp_full_match(entity_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(entity_start_date, '%Y-%m-%d') END) AS INTEGER) AS start_year FROM staged_entities)
SELECT e.start_year, count(DISTINCT e.abn) AS entities,
       count(DISTINCT CASE WHEN p.abn IS NOT NULL THEN e.abn END) AS with_presence,
       CAST(count(DISTINCT CASE WHEN p.abn IS NOT NULL THEN e.abn END) AS DOUBLE)
           / count(DISTINCT e.abn) AS share
FROM dated e
LEFT JOIN present p ON p.abn = e.abn AND p.entity_start_date = e.entity_start_date
GROUP BY e.start_year

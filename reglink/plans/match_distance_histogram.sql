-- Likely-match pairs, entities and pages per edit distance.
SELECT name_distance, count(*) AS pairs,
       count(DISTINCT row(abn, entity_name)) AS entities,
       count(DISTINCT row(lower(trim(url, ' ')), lower(company_name))) AS pages
FROM likely_company_dimension GROUP BY name_distance

-- Likely matches at edit distance 1 or 2.
SELECT abn, entity_name, url, company_name, name_distance
FROM likely_company_dimension WHERE name_distance IN (1, 2)

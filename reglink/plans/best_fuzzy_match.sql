-- The closest entity per page among likely matches (ties: abn, then name).
SELECT url_normalized, company_name_normalized, abn, entity_name, name_distance, candidates
FROM (
    SELECT lower(trim(url, ' ')) AS url_normalized, lower(company_name) AS company_name_normalized,
           abn, entity_name, name_distance,
           count(*) OVER (PARTITION BY lower(trim(url, ' ')), lower(company_name)) AS candidates,
           row_number() OVER (PARTITION BY lower(trim(url, ' ')), lower(company_name)
                              ORDER BY name_distance, abn, entity_name) AS pick
    FROM likely_company_dimension
) ranked WHERE pick = 1

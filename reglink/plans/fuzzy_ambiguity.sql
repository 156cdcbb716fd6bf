-- Pages likely matching two or more ABNs.
SELECT lower(trim(url, ' ')) AS url_normalized, lower(company_name) AS company_name_normalized,
       count(DISTINCT abn) AS abn_count, min(name_distance) AS min_distance
FROM likely_company_dimension
GROUP BY 1, 2 HAVING count(DISTINCT abn) >= 2

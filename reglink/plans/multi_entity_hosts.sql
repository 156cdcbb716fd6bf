-- Hosts whose pages match two or more ABNs exactly.
SELECT lower(regexp_extract(url, '^.*?://([^/]*)', 1, 's')) AS host, count(DISTINCT abn) AS abn_count,
       count(DISTINCT lower(trim(url, ' '))) AS urls
FROM company_dimension GROUP BY 1 HAVING count(DISTINCT abn) >= 2

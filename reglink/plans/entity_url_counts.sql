-- Per exactly matched entity: distinct URLs and hosts.
SELECT abn, entity_name, count(DISTINCT lower(trim(url, ' '))) AS urls,
       count(DISTINCT lower(regexp_extract(url, '^.*?://([^/]*)', 1, 's'))) AS hosts
FROM company_dimension GROUP BY abn, entity_name

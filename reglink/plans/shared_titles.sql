-- Staged titles found on at least five distinct hosts.
SELECT company_name_normalized, count(DISTINCT lower(regexp_extract(url, '^.*?://([^/]*)', 1, 's'))) AS hosts, count(*) AS pages
FROM staged_pages GROUP BY 1 HAVING count(DISTINCT lower(regexp_extract(url, '^.*?://([^/]*)', 1, 's'))) >= 5

-- Per host: staged pages, distinct titles, and pages matching an entity exactly.
SELECT lower(regexp_extract(url, '^.*?://([^/]*)', 1, 's')) AS host, count(*) AS pages, count(DISTINCT company_name_normalized) AS titles,
       count(*) FILTER (WHERE company_name_normalized IN
                        (SELECT lower(trim(entity_name, ' ')) FROM staged_entities)) AS matched_pages
FROM staged_pages GROUP BY 1

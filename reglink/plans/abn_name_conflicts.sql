-- ABNs with more than one staged name.
SELECT abn, count(*) AS name_count, list_sort(list(entity_name)) AS names
FROM staged_entities GROUP BY abn HAVING count(*) >= 2

-- Normalised staged names held by two or more ABNs.
SELECT lower(entity_name) AS name_normalized, count(DISTINCT abn) AS abn_count,
       list_sort(list(DISTINCT abn)) AS abns
FROM staged_entities GROUP BY 1 HAVING count(DISTINCT abn) >= 2

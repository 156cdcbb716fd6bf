-- ABNs recorded under two or more normalised names across raw loads.
WITH named AS (
    SELECT abn, CASE WHEN lower(trim(entity_name, ' ')) <> '' THEN lower(trim(entity_name, ' ')) END
               AS name_normalized
    FROM register_entities WHERE abn IS NOT NULL
)
SELECT abn, count(DISTINCT name_normalized) AS name_count,
       list_sort(list(DISTINCT name_normalized) FILTER (WHERE name_normalized IS NOT NULL)) AS names,
       count(*) AS rows
FROM named GROUP BY abn HAVING count(DISTINCT name_normalized) >= 2

-- Valid raw register rows per staging key, where the key repeats.
SELECT abn, lower(trim(entity_name, ' ')) AS name_normalized, count(*) AS rows,
       count(DISTINCT row(abn, entity_name, entity_type, entity_status, entity_address,
                          entity_postcode, entity_state, entity_start_date)) AS distinct_rows
FROM valid_entities GROUP BY 1, 2 HAVING count(*) >= 2

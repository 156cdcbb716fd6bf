-- Cancelled registrations with exactly matching pages.
SELECT abn, entity_name, any_value(entity_start_date) AS entity_start_date,
       count(DISTINCT lower(trim(url, ' '))) AS urls
FROM company_dimension WHERE entity_status = 'CAN' GROUP BY abn, entity_name

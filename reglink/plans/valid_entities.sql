-- Raw register rows that pass the five staging rules (as_of 2025-06-01).
SELECT * FROM register_entities
WHERE abn IS NOT NULL AND regexp_full_match(abn, '[0-9]{11}')
  AND entity_name IS NOT NULL AND length(trim(entity_name, ' ')) > 0
  AND entity_status IN ('ACT', 'CAN')
  AND length(entity_postcode) = 4
  AND coalesce(CASE WHEN regexp_full_match(entity_start_date, '[0-9]{8}')
              THEN try_strptime(entity_start_date, '%Y%m%d')
         WHEN regexp_full_match(entity_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(entity_start_date, '%Y-%m-%d') END <= TIMESTAMP '2025-06-01 00:00:00', false)

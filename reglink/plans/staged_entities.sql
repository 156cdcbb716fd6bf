-- Staged register entities: valid rows, one per (abn, normalised name), numbered by that key.
WITH vocab AS (
    SELECT DISTINCT lower(trim(type_label, ' ')) AS type_key FROM known_entity_types
),
valid AS (
    SELECT * FROM register_entities
    WHERE abn IS NOT NULL AND regexp_full_match(abn, '[0-9]{11}')
      AND entity_name IS NOT NULL AND length(trim(entity_name, ' ')) > 0
      AND entity_status IN ('ACT', 'CAN')
      AND length(entity_postcode) = 4
      AND coalesce(
            CASE WHEN regexp_full_match(entity_start_date, '[0-9]{8}')
                      THEN try_strptime(entity_start_date, '%Y%m%d')
                 WHEN regexp_full_match(entity_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                      THEN try_strptime(entity_start_date, '%Y-%m-%d') END
            <= TIMESTAMP '2025-06-01 00:00:00', false)
),
ranked AS (
    SELECT *, lower(trim(entity_name, ' ')) AS name_key,
           row_number() OVER (
               PARTITION BY abn, lower(trim(entity_name, ' '))
               ORDER BY abn ASC NULLS LAST, entity_name ASC NULLS LAST, entity_type ASC NULLS LAST,
                        entity_status ASC NULLS LAST, entity_address ASC NULLS LAST,
                        entity_postcode ASC NULLS LAST, entity_state ASC NULLS LAST,
                        entity_start_date ASC NULLS LAST) AS rn
    FROM valid
)
SELECT CAST(row_number() OVER (ORDER BY abn, name_key) AS BIGINT) AS auto_id,
       abn,
       trim(entity_name, ' ') AS entity_name,
       lower(trim(entity_type, ' ')) AS entity_type,
       entity_status,
       trim(entity_address, ' ') AS entity_address,
       entity_postcode,
       trim(entity_state, ' ') AS entity_state,
       entity_start_date,
       TIMESTAMP '2025-06-01 00:00:00' AS ingested_at,
       coalesce(entity_type IS NOT NULL
                AND lower(trim(entity_type, ' ')) NOT IN (SELECT type_key FROM vocab), false)
           AS needs_verification
FROM ranked WHERE rn = 1

-- Every raw register row with its staging flags.
WITH vocab AS (SELECT DISTINCT lower(trim(type_label, ' ')) AS type_key FROM known_entity_types),
flags AS (
    SELECT r.*,
           coalesce(abn IS NOT NULL AND regexp_full_match(abn, '[0-9]{11}'), false) AS is_valid_abn,
           entity_name IS NOT NULL AND length(trim(entity_name, ' ')) > 0 AS is_valid_entity_name,
           CASE WHEN entity_type IS NULL THEN NULL
                ELSE lower(trim(entity_type, ' ')) IN (SELECT type_key FROM vocab) END AS is_known_entity_type,
           entity_status IN ('ACT', 'CAN') AS is_valid_status,
           length(entity_postcode) = 4 AS is_valid_postcode,
           coalesce(CASE WHEN regexp_full_match(entity_start_date, '[0-9]{8}')
              THEN try_strptime(entity_start_date, '%Y%m%d')
         WHEN regexp_full_match(entity_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(entity_start_date, '%Y-%m-%d') END <= TIMESTAMP '2025-06-01 00:00:00', false) AS is_valid_start_date
    FROM register_entities r
)
SELECT *, coalesce(NOT is_known_entity_type, false) AS needs_verification FROM flags

-- Each version of a business's register details, with the loads between which it held.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY abn, ingested_at
        ORDER BY entity_name NULLS LAST, entity_type NULLS LAST, entity_status NULLS LAST, entity_address NULLS LAST,
                 entity_postcode NULLS LAST, entity_state NULLS LAST, entity_start_date NULLS LAST) AS place
    FROM valid_entities
),
states AS (
    SELECT *, [lower(trim(entity_name, ' ')), coalesce(lower(trim(entity_type, ' ')), ''), lower(entity_status),
               lower(trim(entity_postcode, ' ')), coalesce(lower(trim(entity_state, ' ')), ''), replace(entity_start_date, '-', '')] AS state
    FROM ranked WHERE place = 1
),
compared AS (
    SELECT *, lag(state) OVER (PARTITION BY abn ORDER BY ingested_at NULLS FIRST) AS before FROM states
)
SELECT abn, row_number() OVER loads AS version, entity_name, entity_type, entity_status, entity_postcode, entity_state, entity_start_date,
       ingested_at AS valid_from, lead(ingested_at) OVER loads AS valid_to
FROM compared WHERE before IS NULL OR state <> before
WINDOW loads AS (PARTITION BY abn ORDER BY ingested_at NULLS FIRST)

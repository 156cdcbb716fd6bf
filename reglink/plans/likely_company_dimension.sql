-- Likely-company dimension: every entity-page pair within edit distance 2 (cross join).
-- DuckDB's levenshtein counts UTF-8 bytes; the common accented Latin letters are first
-- mapped to distinct unused control characters so that each counts as one character.
WITH e AS (
    SELECT *, translate(lower(trim(entity_name, ' ')), 'àáâäèéêëìíîïòóôöùúûüçñ',
                        chr(1) || chr(2) || chr(3) || chr(4) || chr(5) || chr(6) || chr(7) || chr(8) || chr(14) || chr(15) || chr(16) || chr(17) || chr(18) || chr(19) || chr(20) || chr(21) || chr(22) || chr(23) || chr(24) || chr(25) || chr(26) || chr(27)) AS name_key
    FROM staged_entities
),
p AS (
    SELECT *, translate(company_name_normalized, 'àáâäèéêëìíîïòóôöùúûüçñ',
                        chr(1) || chr(2) || chr(3) || chr(4) || chr(5) || chr(6) || chr(7) || chr(8) || chr(14) || chr(15) || chr(16) || chr(17) || chr(18) || chr(19) || chr(20) || chr(21) || chr(22) || chr(23) || chr(24) || chr(25) || chr(26) || chr(27)) AS name_key
    FROM staged_pages
)
SELECT e.abn, e.entity_name, e.entity_type, e.entity_status, e.entity_address,
       e.entity_postcode, e.entity_state, e.entity_start_date,
       e.ingested_at AS abr_ingested_at, p.url, p.company_name, p.industry,
       p.ingested_at AS web_ingested_at,
       CAST(levenshtein(e.name_key, p.name_key) AS INTEGER) AS name_distance
FROM e CROSS JOIN p
WHERE abs(length(e.name_key) - length(p.name_key)) <= 2
  AND levenshtein(e.name_key, p.name_key) <= 2

-- Staged entities and the hosts whose domain spells their name, with or without its legal ending.
WITH names AS (
    SELECT abn, entity_name, regexp_replace(strip_accents(lower(entity_name)), '[^a-z0-9]', '', 'g') AS full_name,
           regexp_replace(strip_accents(regexp_replace(lower(entity_name),
               '(^|[^\p{L}\p{Nd}])((pty|ltd|limited)([^\p{L}\p{Nd}]+|$))+$', '')), '[^a-z0-9]', '', 'g') AS core
    FROM staged_entities
),
hosts AS (
    SELECT host, pages, regexp_replace(split_part(regexp_replace(host, '^www\.', ''), '.', 1), '[^a-z0-9]', '', 'g') AS label FROM host_summary
),
titled AS (
    SELECT DISTINCT abn, lower(regexp_extract(url, '^.*?://([^/]*)', 1, 's')) AS host FROM company_dimension
)
SELECT n.abn, n.entity_name, h.host, h.pages, t.abn IS NOT NULL AS by_title
FROM names n
JOIN hosts h ON n.core <> '' AND (
    starts_with(h.label, n.core) AND starts_with(n.full_name, h.label)
    OR starts_with(regexp_replace(h.label, '[0-9]+$', ''), n.core) AND starts_with(n.full_name, regexp_replace(h.label, '[0-9]+$', '')))
LEFT JOIN titled t ON t.abn = n.abn AND t.host = h.host

-- Unmatched staged pages whose title, split into segments, holds a staged entity's name.
WITH unmatched AS (
    SELECT url, company_name, company_name_normalized FROM staged_pages p
    WHERE NOT EXISTS (SELECT 1 FROM staged_entities e
                      WHERE lower(trim(e.entity_name, ' ')) = p.company_name_normalized)
),
segments AS (
    SELECT DISTINCT url, company_name, trim(segment, ' ') AS segment
    FROM unmatched, unnest(string_split_regex(regexp_replace(company_name_normalized, '^welcome to ', ''),
                                              ' \| | - | – | — ')) AS s(segment)
    WHERE trim(segment, ' ') <> ''
)
SELECT s.url, s.company_name, s.segment, e.abn, e.entity_name
FROM segments s JOIN staged_entities e ON lower(trim(e.entity_name, ' ')) = s.segment

-- Staged web pages: valid rows, one per (normalised url, normalised title), numbered by that key.
WITH flagged AS (
    SELECT *, regexp_extract(url, '^.*?://([^/]*)', 1, 's') AS host FROM crawl_companies
),
valid AS (
    SELECT * FROM flagged
    WHERE regexp_matches(url, '^https?://.*\..+', 'is')
      AND length(host) <= 253
      AND NOT regexp_matches(host, '[^a-zA-Z0-9.-]')
      AND company_name IS NOT NULL AND length(trim(company_name, ' ')) > 0
      AND (industry IS NULL OR NOT regexp_matches(industry, '[^a-zA-Z0-9 -]'))
),
ranked AS (
    SELECT *, lower(trim(url, ' ')) AS url_normalized,
           lower(trim(company_name, ' ')) AS company_name_normalized,
           row_number() OVER (
               PARTITION BY lower(trim(url, ' ')), lower(trim(company_name, ' '))
               ORDER BY url ASC NULLS LAST, company_name ASC NULLS LAST,
                        industry ASC NULLS LAST) AS rn
    FROM valid
)
SELECT CAST(row_number() OVER (ORDER BY url_normalized, company_name_normalized) AS BIGINT)
           AS auto_id,
       url,
       trim(company_name, ' ') AS company_name,
       trim(industry, ' ') AS industry,
       TIMESTAMP '2025-06-01 00:00:00' AS ingested_at,
       url_normalized,
       company_name_normalized
FROM ranked WHERE rn = 1

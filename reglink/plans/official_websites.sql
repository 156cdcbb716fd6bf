-- Per business, the matched host that the fewest businesses share.
WITH found AS (
    SELECT DISTINCT abn, lower(regexp_extract(url, '^.*?://([^/]*)', 1, 's')) AS host, lower(trim(url, ' ')) AS page
    FROM distinctive_word_matches
),
hosts AS (SELECT abn, host, count(*) AS pages FROM found WHERE host <> '' GROUP BY abn, host),
shared AS (SELECT *, count(*) OVER (PARTITION BY host) - 1 AS other_abns FROM hosts)
SELECT abn, host AS website, pages, other_abns
FROM shared
QUALIFY row_number() OVER (PARTITION BY abn ORDER BY other_abns, pages DESC, host) = 1

-- Entities and pages where the title holds words of at least 0.8 of the name's weight.
WITH names AS (SELECT DISTINCT lower(entity_name) AS name FROM staged_entities),
name_words AS (
    SELECT DISTINCT name, unnest(regexp_extract_all(name, '[\p{L}\p{Nd}]+')) AS word FROM names
),
weights AS (
    SELECT word, ln(1 + (SELECT count(*) FROM names) / count(*)) AS weight FROM name_words GROUP BY word
),
totals AS (SELECT name, sum(weight) AS total FROM name_words JOIN weights USING (word) GROUP BY name),
title_words AS (
    SELECT DISTINCT title, unnest(regexp_extract_all(title, '[\p{L}\p{Nd}]+')) AS word
    FROM (SELECT DISTINCT lower(company_name) AS title FROM staged_pages)
),
scores AS (
    SELECT name, title, round(sum(weight) / any_value(total), 9) AS score
    FROM name_words JOIN weights USING (word) JOIN title_words USING (word) JOIN totals USING (name)
    GROUP BY name, title
)
SELECT abn, entity_name, url, company_name, score
FROM scores
JOIN staged_entities ON lower(entity_name) = name
JOIN staged_pages ON lower(company_name) = title
WHERE score >= 0.8

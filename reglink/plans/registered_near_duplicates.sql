-- Pairs of staged rows of different ABNs whose lower-cased names are within distance 2.
-- Accented Latin letters are mapped to single control characters so DuckDB counts characters.
WITH e AS (
    SELECT abn, entity_name, translate(lower(entity_name), 'àáâäèéêëìíîïòóôöùúûüçñ',
                                       chr(1) || chr(2) || chr(3) || chr(4) || chr(5) || chr(6) || chr(7) || chr(8) || chr(14) || chr(15) || chr(16) || chr(17) || chr(18) || chr(19) || chr(20) || chr(21) || chr(22) || chr(23) || chr(24) || chr(25) || chr(26) || chr(27)) AS name_key
    FROM staged_entities
)
SELECT a.abn AS abn_a, a.entity_name AS name_a, b.abn AS abn_b, b.entity_name AS name_b,
       CAST(levenshtein(a.name_key, b.name_key) AS INTEGER) AS name_distance
FROM e a JOIN e b ON a.abn < b.abn
WHERE abs(length(a.name_key) - length(b.name_key)) <= 2 AND levenshtein(a.name_key, b.name_key) <= 2

-- Metadata records with valid JSON: url, stripped title and first description/industry meta.
WITH meta AS (
    SELECT wat_path, record_no, payload FROM scan_wat
    WHERE warc_type = 'metadata' AND json_valid(payload)
),
fields AS (
    SELECT wat_path, record_no,
           coalesce(json_extract_string(payload, '$.Envelope."WARC-Header-Metadata"."WARC-Target-URI"'), '') AS url,
           json_extract_string(payload, '$.Envelope."Payload-Metadata"."HTTP-Response-Metadata"."HTML-Metadata".Head.Title') AS title,
           list_filter(json_extract(payload, '$.Envelope."Payload-Metadata"."HTTP-Response-Metadata"."HTML-Metadata".Head.Metas[*]'),
                       lambda m: lower(json_extract_string(m, '$.name')) IN ('description', 'industry')) AS metas
    FROM meta
)
SELECT wat_path, record_no, url,
       coalesce(regexp_replace(title, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS company_name,
       coalesce(regexp_replace(json_extract_string(metas[1], '$.content'), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS industry,
       CAST(NULL AS TIMESTAMP) AS ingested_at
FROM fields

-- Metadata records whose payload is not valid JSON.
SELECT wat_path, record_no, content_length, payload FROM scan_wat
WHERE warc_type = 'metadata' AND NOT json_valid(payload)

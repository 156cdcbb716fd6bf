-- Every archive record split into WARC header fields and payload.
WITH cut AS (
    SELECT wat_path, record_no, record, strpos(record, chr(13) || chr(10) || chr(13) || chr(10)) AS header_end FROM wat_records
),
parts AS (
    SELECT wat_path, record_no,
           substr(record, 1, header_end - 1) AS header_block,
           CASE WHEN ends_with(record, chr(13) || chr(10) || chr(13) || chr(10))
                THEN substr(record, header_end + 4, length(record) - header_end - 7)
                ELSE substr(record, header_end + 4) END AS payload
    FROM cut
)
SELECT wat_path, record_no,
       CASE WHEN regexp_matches(header_block, '(?m)^WARC-Type:') THEN regexp_extract(header_block, '(?m)^WARC-Type:[ \t]*(.*?)[ \t]*\r?$', 1) END AS warc_type,
       CASE WHEN regexp_matches(header_block, '(?m)^WARC-Target-URI:') THEN regexp_extract(header_block, '(?m)^WARC-Target-URI:[ \t]*(.*?)[ \t]*\r?$', 1) END AS target_uri,
       CASE WHEN regexp_matches(header_block, '(?m)^WARC-Record-ID:') THEN regexp_extract(header_block, '(?m)^WARC-Record-ID:[ \t]*(.*?)[ \t]*\r?$', 1) END AS record_id,
       try_strptime(CASE WHEN regexp_matches(header_block, '(?m)^WARC-Date:') THEN regexp_extract(header_block, '(?m)^WARC-Date:[ \t]*(.*?)[ \t]*\r?$', 1) END, '%Y-%m-%dT%H:%M:%SZ') AS warc_date,
       TRY_CAST(CASE WHEN regexp_matches(header_block, '(?m)^Content-Length:') THEN regexp_extract(header_block, '(?m)^Content-Length:[ \t]*(.*?)[ \t]*\r?$', 1) END AS BIGINT) AS content_length,
       payload
FROM parts

-- Company dimension: staged entities joined to staged pages on equal normalised names.
SELECT e.abn, e.entity_name, e.entity_type, e.entity_status, e.entity_address,
       e.entity_postcode, e.entity_state, e.entity_start_date,
       e.ingested_at AS abr_ingested_at, p.url, p.industry, p.ingested_at AS web_ingested_at
FROM staged_entities e
JOIN staged_pages p ON lower(trim(e.entity_name, ' ')) = p.company_name_normalized

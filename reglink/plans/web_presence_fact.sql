-- Web-presence fact: the six fact columns of every company-dimension row.
SELECT abn, url, entity_name, industry, abr_ingested_at, web_ingested_at
FROM company_dimension

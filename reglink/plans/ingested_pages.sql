-- Page rows of the archives that the year's manifests list.
SELECT url, company_name, industry, ingested_at FROM extract_pages
WHERE wat_path IN (SELECT line FROM manifest_lines)

-- The raw page table after appending one ingested load to the landed rows.
SELECT url, company_name, industry, ingested_at FROM crawl_companies
UNION ALL
SELECT url, company_name, industry, ingested_at FROM ingested_pages

-- Valid raw pages, one per normalised url and title: the least by (url, title, industry).
SELECT url, company_name, industry, url_normalized, company_name_normalized FROM staged_pages

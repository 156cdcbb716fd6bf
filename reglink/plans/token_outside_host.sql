-- Staged pages whose host (port removed) does not end with the token.
SELECT url, company_name, host FROM (
    SELECT url, company_name, lower(regexp_replace(regexp_extract(url, '^.*?://([^/]*)', 1, 's'), ':[^:]*$', '')) AS host FROM staged_pages
) hosts WHERE NOT ends_with(host, '.au')

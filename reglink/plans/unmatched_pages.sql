-- Staged pages whose title equals no staged entity's normalised name.
SELECT p.url, p.company_name, p.url_normalized, p.company_name_normalized
FROM staged_pages p
WHERE NOT EXISTS (SELECT 1 FROM staged_entities e
                  WHERE lower(trim(e.entity_name, ' ')) = p.company_name_normalized)

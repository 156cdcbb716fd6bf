-- Staged entities with no exactly matching staged page.
SELECT e.abn, e.entity_name, e.entity_status, e.entity_state
FROM staged_entities e
WHERE NOT EXISTS (SELECT 1 FROM company_dimension m
                  WHERE m.abn = e.abn AND m.entity_name = e.entity_name)

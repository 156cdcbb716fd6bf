-- Raw register rows failing a staging rule, with the failed rules in rule order.
SELECT abn, entity_name, entity_type, entity_status, entity_address, entity_postcode,
       entity_state, entity_start_date, ingested_at,
       list_filter([CASE WHEN NOT coalesce(is_valid_abn, false) THEN 'abn' END,
                    CASE WHEN NOT coalesce(is_valid_entity_name, false) THEN 'entity_name' END,
                    CASE WHEN NOT coalesce(is_valid_status, false) THEN 'entity_status' END,
                    CASE WHEN NOT coalesce(is_valid_postcode, false) THEN 'entity_postcode' END,
                    CASE WHEN NOT coalesce(is_valid_start_date, false) THEN 'entity_start_date' END],
                   lambda x: x IS NOT NULL) AS failed_rules
FROM entity_rule_flags
WHERE NOT coalesce(is_valid_abn AND is_valid_entity_name AND is_valid_status
                   AND is_valid_postcode AND is_valid_start_date, false)

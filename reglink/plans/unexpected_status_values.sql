-- Raw status values other than exactly ACT or CAN.
SELECT entity_status, count(*) AS rows FROM register_entities
WHERE entity_status IS NOT NULL AND entity_status NOT IN ('ACT', 'CAN')
GROUP BY entity_status

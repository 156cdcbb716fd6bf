-- Staged entities whose type is outside the known vocabulary.
SELECT abn, entity_name, entity_type FROM staged_entities WHERE needs_verification

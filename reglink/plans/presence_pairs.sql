-- Staged entities paired with deduplicated pages of equal normalised name.
SELECT abn, url, entity_name, industry FROM web_presence_fact

SELECT DISTINCT ON (record_id) * FROM new_marketing_events ORDER BY record_id, loaded_at

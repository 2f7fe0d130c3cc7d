-- RAW product events and the first copy of each feed record, which alone have a record_id.
FROM raw_product_events
UNION ALL BY NAME
(SELECT DISTINCT ON (record_id) * FROM new_product_events ORDER BY record_id, loaded_at)

-- RAW marketing events and the first copy of each feed record, which alone have a record_id.
FROM raw_marketing_events UNION ALL BY NAME FROM $stream_drop_redeliveries

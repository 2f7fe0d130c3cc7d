-- Marketing events with their UTC day.
SELECT *, timezone('UTC', event_ts)::DATE AS event_date FROM raw_marketing_events

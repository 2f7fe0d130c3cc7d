-- Product events with their UTC day and the name of the stage they would reach.
SELECT *, timezone('UTC', event_ts)::DATE AS event_date,
       product_family || ' ' || event_type AS stage
FROM raw_product_events

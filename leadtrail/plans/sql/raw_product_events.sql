SELECT event_ts, customer_id, product_family, event_type, amount FROM raw_product_events

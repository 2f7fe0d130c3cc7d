SELECT DISTINCT 'p_' || product_family AS product_id, product_family FROM raw_product_events

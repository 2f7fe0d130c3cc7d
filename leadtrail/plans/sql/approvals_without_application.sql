SELECT customer_id, product_family, event_ts, amount
FROM raw_product_events AS approval
WHERE event_type = 'approved' AND NOT EXISTS (
    FROM raw_product_events AS application
    WHERE application.event_type = 'applied'
      AND application.customer_id = approval.customer_id
      AND application.product_family = approval.product_family
      AND application.event_ts <= approval.event_ts
)

SELECT DISTINCT ON (asked.customer_id, asked.product_family, applied_ts)
       asked.customer_id, asked.product_family, applied_ts, attempt, applied_amount,
       event_ts AS approved_ts, amount AS approved_amount
FROM $credit_applications AS asked
LEFT JOIN raw_product_events AS answer
       ON answer.customer_id = asked.customer_id AND answer.product_family = asked.product_family
      AND event_type = 'approved' AND event_ts >= applied_ts
      AND (next_ts IS NULL OR event_ts < next_ts)
ORDER BY asked.customer_id, asked.product_family, applied_ts, event_ts, amount DESC NULLS LAST

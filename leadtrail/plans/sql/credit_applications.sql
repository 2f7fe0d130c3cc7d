-- Distinct loan and mortgage applications, numbered, with the time of the next one.
SELECT customer_id, product_family, event_ts AS applied_ts, event_date AS applied_date,
       max(amount) AS applied_amount, row_number() OVER attempts AS attempt,
       lead(event_ts) OVER attempts AS next_ts, lead(event_date) OVER attempts AS next_date
FROM $dated_products
WHERE stage IN ('loan applied', 'mortgage applied')
GROUP BY customer_id, product_family, event_ts, event_date
WINDOW attempts AS (PARTITION BY customer_id, product_family ORDER BY event_ts)

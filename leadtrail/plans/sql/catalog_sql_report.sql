WITH events AS (
    SELECT event_date, customer_id, true AS is_marketing, cost FROM $dated_marketing
    UNION ALL BY NAME
    SELECT event_date, customer_id, false AS is_marketing, amount FROM $dated_products
), winners AS (
    SELECT customer_id, first_campaign_id FROM $first_touch
    WHERE customer_id IN (SELECT customer_id FROM raw_customers)
)
SELECT event_date, first_campaign_id, strftime(event_date, '%U')::BIGINT AS "week",
       count(*) FILTER (is_marketing) AS marketing_events,
       count(*) FILTER (NOT is_marketing) AS product_events,
       coalesce(sum(cost), 0) AS cost, coalesce(sum(amount), 0) AS amount
FROM events LEFT JOIN winners USING (customer_id)
WHERE event_date BETWEEN DATE '2025-02-01' AND DATE '2025-02-28'
GROUP BY event_date, first_campaign_id

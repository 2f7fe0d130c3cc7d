SELECT customer_id, count(campaign_id) AS marketing_events,
       count(campaign_id) FILTER (event_type = 'lead') AS lead_events,
       count(product_family) AS product_events, coalesce(sum(cost), 0) AS cost,
       min(event_ts) AS first_seen_ts, max(event_ts) AS last_seen_ts
FROM (FROM raw_marketing_events UNION ALL BY NAME FROM raw_product_events)
ANTI JOIN raw_customers USING (customer_id)
GROUP BY customer_id

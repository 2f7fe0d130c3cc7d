SELECT event_date, event_type, count(*) AS row_count, count(DISTINCT customer_id) AS customers,
       coalesce(sum(cost), 0) AS cost
FROM $load_raw_marketing_events
GROUP BY ALL

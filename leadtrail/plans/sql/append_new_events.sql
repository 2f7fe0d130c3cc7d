SELECT table_name, timezone('UTC', event_ts)::DATE AS event_date,
       count(*) - count(record_id) AS rows_before, count(record_id) AS rows_added,
       count(*) AS rows_after, coalesce(sum(cost), 0) AS money_total
FROM (
    SELECT 'raw_marketing_events' AS table_name, event_ts, record_id, cost FROM $all_marketing
    UNION ALL SELECT 'raw_product_events', event_ts, record_id, amount FROM $all_products
)
GROUP BY ALL

SELECT table_name, "day", count(*) AS row_count, count(money) AS money_rows,
       coalesce(sum(money), 0) AS money_total, sum(length(words))::BIGINT AS text_length
FROM (
    SELECT 'raw_marketing_events', event_date, cost,
           customer_id || campaign_id || source || channel || device || event_type
    FROM $dated_marketing
    UNION ALL
    SELECT 'raw_product_events', event_date, amount, customer_id || product_family || event_type
    FROM $dated_products
    UNION ALL
    SELECT 'raw_customers', created_date, NULL, customer_id || age_band || residency || segment
    FROM raw_customers
) AS exported (table_name, "day", money, words)
GROUP BY ALL

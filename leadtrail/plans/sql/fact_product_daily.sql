SELECT strftime(event_date, '%Y%m%d') AS date_id, 'p_' || product_family AS product_id,
       count(*) FILTER (event_type = 'opened') AS opened,
       count(*) FILTER (event_type = 'activated') AS activated,
       count(*) FILTER (event_type = 'applied') AS applied,
       count(*) FILTER (event_type = 'approved') AS approved,
       count(DISTINCT customer_id) AS customers,
       coalesce(sum(amount) FILTER (event_type = 'applied'), 0) AS applied_amount,
       coalesce(sum(amount) FILTER (event_type = 'approved'), 0) AS approved_amount
FROM $dated_products
GROUP BY ALL

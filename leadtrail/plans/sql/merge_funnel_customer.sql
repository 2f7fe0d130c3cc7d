-- A rebuild, with the updated tables standing in for RAW.
WITH listed_now AS $upsert_dim_customer, marketing_now AS $all_marketing,
products_now AS $all_products
FROM (
    WITH raw_customers AS (FROM listed_now),
         raw_marketing_events AS (FROM marketing_now),
         raw_product_events AS (FROM products_now)
    FROM $fact_funnel_customer
)

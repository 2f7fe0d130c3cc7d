-- A rebuild over the updated tables, except that no date is ever removed from its dimension.
WITH listed_now AS $upsert_dim_customer, marketing_now AS $all_marketing,
products_now AS $all_products,
members AS $merge_dimensions
SELECT * REPLACE (
    CASE table_name WHEN 'dim_date' THEN (SELECT count(*) FROM members WHERE dimension = 'date')
                    ELSE row_count END AS row_count
)
FROM (
    WITH raw_customers AS (FROM listed_now),
         raw_marketing_events AS (FROM marketing_now),
         raw_product_events AS (FROM products_now)
    FROM $build_mart
)

WITH customers AS (
    SELECT 'raw_customers' AS table_name, count(*) AS total_rows,
           count(*) FILTER (age_band NOT IN ('18-25', '26-35', '36-45', '46-60', '60+'))
               AS age_band,
           count(*) FILTER (residency NOT IN ('AD', 'ES', 'FR')) AS residency,
           count(*) FILTER (segment NOT IN ('mass', 'affluent')) AS segment,
           count(*) - count(DISTINCT whole) AS repeated_row,
           count(*) - count(DISTINCT customer_id) AS repeated_id
    FROM raw_customers AS whole
), marketing AS (
    SELECT 'raw_marketing_events' AS table_name, count(*) AS total_rows,
           count(*) FILTER (source NOT IN ('google', 'meta', 'email', 'seo', 'branch_referral'))
               AS source,
           count(*) FILTER (channel NOT IN ('web', 'app', 'branch')) AS channel,
           count(*) FILTER (device NOT IN ('mobile', 'desktop')) AS device,
           count(*) FILTER (event_type NOT IN ('impression', 'click', 'lead')) AS event_type,
           count(*) - count(DISTINCT whole) AS repeated_row,
           count(*) FILTER (cost < 0) AS negative_money,
           count(*) FILTER (campaign_id IN (
               SELECT campaign_id FROM raw_marketing_events
               GROUP BY campaign_id HAVING count(DISTINCT source) > 1
           )) AS several_sources
    FROM raw_marketing_events AS whole
), products AS (
    SELECT 'raw_product_events' AS table_name, count(*) AS total_rows,
           count(*) FILTER (product_family NOT IN ('account', 'card', 'loan', 'mortgage'))
               AS product_family,
           count(*) FILTER (event_type NOT IN ('opened', 'applied', 'approved', 'activated'))
               AS event_type,
           count(*) - count(DISTINCT whole) AS repeated_row,
           count(*) FILTER (amount < 0) AS negative_money,
           count(*) FILTER (product_family IN ('loan', 'mortgage') AND amount IS NULL)
               AS missing_amount,
           count(amount) FILTER (product_family IN ('account', 'card')) AS unexpected_amount
    FROM raw_product_events AS whole
)
SELECT table_name, "rule", total_rows, failing_rows
FROM (
    UNPIVOT (FROM customers UNION ALL BY NAME FROM marketing UNION ALL BY NAME FROM products)
    ON COLUMNS(* EXCLUDE (table_name, total_rows)) INTO NAME "rule" VALUE failing_rows
)

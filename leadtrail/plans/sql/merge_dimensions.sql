WITH marketing AS $all_marketing, products AS $all_products,
sightings (dimension, member_id, in_feed) AS (
    SELECT 'campaign', campaign_id, record_id IS NOT NULL FROM marketing
    UNION SELECT 'channel', 'ch_' || channel, record_id IS NOT NULL FROM marketing
    UNION SELECT 'product', 'p_' || product_family, record_id IS NOT NULL FROM products
    UNION SELECT 'date', strftime(timezone('UTC', event_ts), '%Y%m%d'), record_id IS NOT NULL
          FROM (FROM marketing UNION ALL BY NAME FROM products)
    UNION SELECT 'date', strftime(created_date, '%Y%m%d'), false FROM raw_customers
    UNION SELECT 'date', strftime(created_date, '%Y%m%d'), true FROM customer_changes
          WHERE created_date IS NOT NULL
)
SELECT dimension, member_id, bool_and(in_feed) AS is_new FROM sightings GROUP BY ALL

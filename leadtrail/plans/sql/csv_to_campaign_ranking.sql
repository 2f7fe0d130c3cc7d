-- The loaded lines stand in for RAW.
WITH raw_customers AS $load_raw_customers,
raw_marketing_events AS (SELECT * EXCLUDE (event_date) FROM $load_raw_marketing_events),
raw_product_events AS (SELECT * EXCLUDE (event_date) FROM $load_raw_product_events),
spend AS (SELECT campaign_id, coalesce(sum(cost), 0) AS cost FROM raw_marketing_events GROUP BY ALL)
SELECT *, row_number() OVER (ORDER BY accounts_opened DESC, campaign_id) AS "position"
FROM (
    SELECT campaign_id, coalesce(sum(COLUMNS('leads|accounts_opened')), 0)::BIGINT,
           sum(accounts_opened) / sum(leads) AS lead_to_account_rate, cost
    FROM spend LEFT JOIN $funnel_flags USING (campaign_id)
    GROUP BY campaign_id, cost
)

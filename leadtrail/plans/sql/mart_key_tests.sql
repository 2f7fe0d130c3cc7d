-- A fresh mart draws its dimensions from the same rows as its facts, so only the repeats in the
-- customer list can fail.
SELECT table_name, "rule",
       CASE WHEN "rule" = 'unique' AND table_name IN ('dim_customer', 'fact_funnel_customer')
            THEN (SELECT count(*) - count(DISTINCT customer_id) FROM raw_customers)
            ELSE 0 END AS failing_rows
FROM (
    SELECT table_name, unnest(['unique'] || pointing) AS "rule"
    FROM (
        VALUES ('dim_customer', []), ('dim_campaign', []), ('dim_channel', []),
               ('dim_product', []), ('dim_date', []),
               ('fact_marketing_daily', ['date_id', 'campaign_id', 'channel_id']),
               ('funnel_kpis_daily', ['date_id', 'campaign_id', 'channel_id']),
               ('fact_funnel_customer', [
                   'customer_id', 'lead_date_id', 'account_opened_date_id', 'card_opened_date_id',
                   'loan_applied_date_id', 'loan_approved_date_id', 'mortgage_applied_date_id',
                   'mortgage_approved_date_id', 'first_campaign_id', 'first_channel_id'
               ])
    ) AS mart (table_name, pointing)
)

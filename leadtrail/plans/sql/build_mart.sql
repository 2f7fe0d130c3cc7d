SELECT 'dim_customer' AS table_name, count(*) AS row_count,
       NULL::BIGINT AS leads, NULL::BIGINT AS accounts_opened
FROM $dim_customer
UNION ALL SELECT 'dim_campaign', count(*), NULL, NULL FROM $dim_campaign
UNION ALL SELECT 'dim_channel', count(*), NULL, NULL FROM $dim_channel
UNION ALL SELECT 'dim_product', count(*), NULL, NULL FROM $dim_product
UNION ALL SELECT 'dim_date', count(*), NULL, NULL FROM $dim_date
UNION ALL
SELECT 'fact_marketing_daily', count(*), coalesce(sum(leads), 0)::BIGINT, NULL
FROM $fact_marketing_daily
UNION ALL
SELECT 'fact_funnel_customer', count(*), count(lead_date_id), count(account_opened_date_id)
FROM $fact_funnel_customer
UNION ALL
SELECT 'funnel_kpis_daily', count(*), coalesce(sum(leads), 0)::BIGINT,
       coalesce(sum(accounts_opened), 0)::BIGINT
FROM $funnel_kpis_daily

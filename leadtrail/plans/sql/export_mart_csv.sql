SELECT 'dim_campaign' AS table_name, 'campaign_id,source' AS "header",
       concat_ws('|', *COLUMNS(*)) AS record
FROM $dim_campaign
UNION ALL
SELECT 'dim_channel', 'channel_id,channel', concat_ws('|', *COLUMNS(*)) FROM $dim_channel
UNION ALL
SELECT 'dim_date', 'date_id,full_date,month,year,week', concat_ws('|', *COLUMNS(*)) FROM $dim_date
UNION ALL
SELECT 'fact_marketing_daily', 'date_id,campaign_id,channel_id,impressions,clicks,leads,cost',
       concat_ws('|', *COLUMNS(*))
FROM $fact_marketing_daily

WITH spend AS (
    SELECT campaign_id, channel_id, sum(impressions)::BIGINT AS impressions,
           sum(clicks)::BIGINT AS clicks, sum(leads)::BIGINT AS lead_events, sum(cost) AS cost
    FROM $fact_marketing_daily GROUP BY ALL
), credited AS (
    SELECT campaign_id, channel_id, sum(accounts_opened) AS accounts
    FROM $funnel_flags GROUP BY ALL
)
SELECT spend.*, coalesce(accounts, 0)::BIGINT AS accounts_opened,
       clicks / nullif(impressions, 0) AS click_rate,
       cost::DOUBLE / nullif(clicks, 0) AS cost_per_click,
       cost::DOUBLE / nullif(lead_events, 0) AS cost_per_lead,
       cost::DOUBLE / nullif(accounts, 0) AS cost_per_account
FROM spend LEFT JOIN credited USING (campaign_id, channel_id)

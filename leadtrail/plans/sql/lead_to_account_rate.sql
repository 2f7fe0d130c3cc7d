SELECT campaign_id, channel_id,
       sum(above)::BIGINT AS attributed_accounts, sum(below)::BIGINT AS leads,
       sum(above) / nullif(sum(below), 0) AS lead_to_account_rate
FROM $rate_parts
WHERE metric = 'lead_to_account'
GROUP BY ALL

SELECT campaign_id, channel_id,
       sum(above)::BIGINT AS mortgages_approved, sum(below)::BIGINT AS mortgages_applied,
       sum(above) / nullif(sum(below), 0) AS mortgage_approval_rate
FROM $rate_parts
WHERE metric = 'mortgage_approval'
GROUP BY ALL

SELECT campaign_id, channel_id,
       sum(above)::BIGINT AS loans_approved, sum(below)::BIGINT AS loans_applied,
       sum(above) / nullif(sum(below), 0) AS loan_approval_rate
FROM $rate_parts
WHERE metric = 'loan_approval'
GROUP BY ALL

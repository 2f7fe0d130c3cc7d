SELECT campaign_id, channel_id,
       sum(above)::BIGINT AS cards_opened, sum(below)::BIGINT AS accounts_opened,
       sum(above) / nullif(sum(below), 0) AS account_to_card_rate
FROM $rate_parts
WHERE metric = 'account_to_card'
GROUP BY ALL

SELECT date_id, campaign_id, channel_id, sum(COLUMNS('leads|s_opened|s_applied|s_approved'))::BIGINT
FROM $funnel_flags
GROUP BY ALL

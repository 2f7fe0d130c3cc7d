SELECT DISTINCT ON (campaign_id) campaign_id, source FROM raw_marketing_events ORDER BY ALL

SELECT CASE WHEN grouping(date_id) = 0 THEN 'cohort'
            WHEN grouping(campaign_id) = 0 THEN 'campaign'
            ELSE 'channel' END AS "level",
       date_id, campaign_id, channel_id, metric,
       sum(above)::BIGINT AS numerator, sum(below)::BIGINT AS denominator
FROM $rate_parts
WHERE metric <> 'lead_to_account_gross'
GROUP BY metric, GROUPING SETS ((date_id, campaign_id, channel_id), (campaign_id), (channel_id))
HAVING sum(above) > sum(below)

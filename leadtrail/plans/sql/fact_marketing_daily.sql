SELECT strftime(event_date, '%Y%m%d') AS date_id, campaign_id, 'ch_' || channel AS channel_id,
       count(*) FILTER (event_type = 'impression') AS impressions,
       count(*) FILTER (event_type = 'click') AS clicks,
       count(*) FILTER (event_type = 'lead') AS leads,
       coalesce(sum(cost), 0) AS cost
FROM $dated_marketing
GROUP BY ALL

SELECT strftime(timezone('UTC', event_ts), '%Y%m%d') AS date_id, campaign_id,
       'ch_' || channel AS channel_id,
       count(*) FILTER (event_type = 'impression') AS impressions,
       count(*) FILTER (event_type = 'click') AS clicks,
       count(*) FILTER (event_type = 'lead') AS leads,
       coalesce(sum(cost), 0) AS cost,
       CASE count(record_id) WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted'
                             ELSE 'updated' END AS status
FROM $all_marketing
GROUP BY ALL

SELECT DISTINCT ON (opening.customer_id, opened_ts) opening.customer_id,
       opening.event_ts AS opened_ts, touch.event_ts AS lead_ts, campaign_id,
       'ch_' || channel AS channel_id
FROM $dated_products AS opening
LEFT JOIN raw_marketing_events AS touch
       ON touch.customer_id = opening.customer_id AND touch.event_type = 'lead'
      AND touch.event_ts BETWEEN opening.event_ts - INTERVAL 360 HOUR AND opening.event_ts
WHERE stage = 'account opened'
ORDER BY opening.customer_id, opened_ts, lead_ts DESC, campaign_id, channel_id

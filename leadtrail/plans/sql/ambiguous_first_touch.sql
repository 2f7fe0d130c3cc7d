SELECT customer_id, first_lead_ts, count(DISTINCT (campaign_id, channel)) AS candidates,
       count(DISTINCT (campaign_id, channel)) FILTER (event_type = 'lead') AS lead_candidates,
       first_campaign_id, first_channel_id
FROM $first_touch JOIN raw_marketing_events USING (customer_id)
WHERE event_ts = first_lead_ts
GROUP BY ALL
HAVING candidates > 1

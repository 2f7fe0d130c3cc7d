SELECT event_ts, customer_id, campaign_id, source, channel, device, event_type, cost
FROM raw_marketing_events

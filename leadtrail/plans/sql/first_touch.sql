SELECT customer_id, event_ts AS first_lead_ts, strftime(event_date, '%Y%m%d') AS lead_date_id,
       campaign_id AS first_campaign_id, 'ch_' || channel AS first_channel_id
FROM $first_lead_events

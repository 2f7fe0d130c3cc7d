SELECT customer_id, event_ts AS first_lead_ts FROM $first_lead_events

-- The whole event that is each customer's first lead.
SELECT * FROM $dated_marketing WHERE event_type = 'lead'
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY event_ts, campaign_id, channel) = 1

WITH last_touches AS (
    SELECT DISTINCT ON (customer_id) customer_id, event_ts, campaign_id, channel
    FROM $journey_touches
    WHERE event_type <> 'impression'
    ORDER BY customer_id, event_ts DESC, campaign_id, channel
)
SELECT customer_id, account_opened_ts, event_ts AS last_touch_ts, campaign_id AS last_campaign_id,
       'ch_' || channel AS last_channel_id, first_campaign_id
FROM $conversions
LEFT JOIN last_touches USING (customer_id)
LEFT JOIN $first_touch USING (customer_id)

SELECT click.customer_id, click.campaign_id, click.event_ts AS click_ts, click.cost,
       CASE WHEN shown.event_ts >= click.event_ts - INTERVAL 120 MINUTE THEN shown.event_ts END
           AS impression_ts
FROM (FROM raw_marketing_events WHERE event_type = 'click') AS click
ASOF LEFT JOIN (FROM raw_marketing_events WHERE event_type = 'impression') AS shown
    USING (customer_id, campaign_id, event_ts)

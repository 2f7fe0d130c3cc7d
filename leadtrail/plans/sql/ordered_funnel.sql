WITH steps AS (
    SELECT customer_id, event_ts, event_type AS step FROM raw_marketing_events
    WHERE event_type IN ('click', 'lead')
    UNION ALL SELECT customer_id, event_ts, stage FROM $dated_products
), entered AS (
    SELECT DISTINCT ON (customer_id) customer_id, event_ts AS since, channel, device
    FROM raw_marketing_events WHERE event_type = 'impression' ORDER BY ALL
), clicked AS (
    SELECT customer_id, min(event_ts) AS since FROM entered JOIN steps USING (customer_id)
    WHERE step = 'click' AND event_ts >= entered.since GROUP BY ALL
), led AS (
    SELECT customer_id, min(event_ts) AS since FROM clicked JOIN steps USING (customer_id)
    WHERE step = 'lead' AND event_ts >= clicked.since GROUP BY ALL
), opened AS (
    SELECT customer_id, min(event_ts) AS since FROM led JOIN steps USING (customer_id)
    WHERE step = 'account opened' AND event_ts >= led.since GROUP BY ALL
), carded AS (
    SELECT customer_id, min(event_ts) AS since FROM opened JOIN steps USING (customer_id)
    WHERE step = 'card opened' AND event_ts >= opened.since GROUP BY ALL
)
SELECT 'ch_' || channel AS channel_id, device, count(*) AS reached_impression,
       count(clicked.since) AS reached_click, count(led.since) AS reached_lead,
       count(opened.since) AS reached_account, count(carded.since) AS reached_card
FROM entered
LEFT JOIN clicked USING (customer_id)
LEFT JOIN led USING (customer_id)
LEFT JOIN opened USING (customer_id)
LEFT JOIN carded USING (customer_id)
GROUP BY ALL

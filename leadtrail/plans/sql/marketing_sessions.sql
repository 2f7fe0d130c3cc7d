WITH marked AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY customer_id ORDER BY event_ts)
                         + INTERVAL 30 MINUTE AS after_pause
    FROM raw_marketing_events
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_id ORDER BY event_ts)
                  AS visit
    FROM marked
)
SELECT customer_id, min(event_ts) AS session_start, max(event_ts) AS session_end,
       count(*) AS events,
       count(*) FILTER (event_type = 'click') AS clicks,
       count(*) FILTER (event_type = 'lead') AS leads,
       count(DISTINCT campaign_id) AS campaigns, coalesce(sum(cost), 0) AS cost
FROM numbered
GROUP BY customer_id, visit

SELECT customer_id, to_timestamp((floor(epoch(event_ts) / 300) - back) * 300) AS window_start,
       count(*) AS clicks, coalesce(sum(cost), 0) AS cost,
       min(event_ts) AS first_click_ts, max(event_ts) AS last_click_ts
FROM (SELECT *, unnest([0, 1]) AS back FROM raw_marketing_events WHERE event_type = 'click')
GROUP BY ALL
HAVING count(*) >= 5

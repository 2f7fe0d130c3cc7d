WITH exposures AS (
    SELECT *, min(event_ts) FILTER (event_type = 'lead')
                  OVER (PARTITION BY customer_id, campaign_id) AS lead_ts
    FROM raw_marketing_events
    QUALIFY event_type = 'impression' AND (lead_ts IS NULL OR event_ts < lead_ts)
), exposed AS (
    SELECT campaign_id, customer_id, lead_ts, least(count(*), 20) AS frequency, sum(cost) AS cost
    FROM exposures GROUP BY ALL
)
SELECT campaign_id, frequency, count(*) AS customers, count(lead_ts) AS lead_customers,
       count(lead_ts) / count(*) AS lead_rate, coalesce(sum(cost), 0) AS impression_cost
FROM exposed
GROUP BY ALL

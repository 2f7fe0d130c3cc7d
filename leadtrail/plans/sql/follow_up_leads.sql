WITH clicking AS (
    SELECT customer_id, count(*) FILTER (event_type = 'click') AS clicks
    FROM raw_marketing_events GROUP BY ALL
)
SELECT campaign_id,
       row_number() OVER (PARTITION BY campaign_id ORDER BY clicks DESC, event_ts DESC, customer_id)
           AS "position",
       customer_id, event_ts AS first_lead_ts, clicks
FROM $first_lead_events
JOIN clicking USING (customer_id)
SEMI JOIN raw_customers USING (customer_id)
ANTI JOIN $conversions USING (customer_id)
WHERE $last_day - event_date > 14
QUALIFY "position" <= 50

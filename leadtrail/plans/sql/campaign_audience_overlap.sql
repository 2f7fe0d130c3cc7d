WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY campaign_id) AS audience
    FROM (
        SELECT DISTINCT campaign_id, customer_id FROM raw_marketing_events
        WHERE event_type = 'impression'
    )
)
SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b,
       a.audience AS audience_a, b.audience AS audience_b, count(*) AS shared_customers,
       count(*) / (a.audience + b.audience - count(*)) AS jaccard
FROM audiences AS a JOIN audiences AS b USING (customer_id)
WHERE a.campaign_id < b.campaign_id
GROUP BY a.campaign_id, b.campaign_id, a.audience, b.audience

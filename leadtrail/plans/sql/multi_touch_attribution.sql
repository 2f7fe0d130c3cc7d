WITH numbered AS (
    SELECT *, count(*) OVER journey AS n,
           row_number() OVER (journey ORDER BY event_ts, campaign_id, channel) AS place,
           pow(0.5, (epoch_us(max(event_ts) OVER journey) - epoch_us(event_ts)) / (168 * 3600e6))
               AS weight
    FROM $journey_touches
    WHERE converted
    WINDOW journey AS (PARTITION BY customer_id)
)
SELECT campaign_id, 'ch_' || channel AS channel_id, count(*) AS touches,
       count(DISTINCT customer_id) AS customers, sum(1 / n) AS linear_credit,
       sum(CASE WHEN n < 3 THEN 1 / n WHEN place IN (1, n) THEN 0.4 ELSE 0.2 / (n - 2) END)
           AS position_credit,
       sum(weight / all_weight) AS decay_credit
FROM (SELECT *, sum(weight) OVER (PARTITION BY customer_id) AS all_weight FROM numbered)
GROUP BY ALL

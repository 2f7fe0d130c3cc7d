WITH spend AS (
    SELECT campaign_id, event_date, coalesce(sum(cost), 0) AS cost
    FROM $dated_marketing GROUP BY ALL
), compared AS (
    SELECT this.*, count(past.cost) AS baseline_days,
           CASE WHEN count(past.cost) >= 7
                THEN list(past.cost ORDER BY past.cost)[(count(past.cost) + 1) // 2]
           END AS baseline_cost
    FROM spend AS this
    LEFT JOIN spend AS past
           ON past.campaign_id = this.campaign_id
          AND this.event_date - past.event_date BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT *, coalesce(baseline_cost > 0 AND cost > 3 * baseline_cost, false) AS is_anomaly
FROM compared

WITH subjects AS (
    SELECT *, min(held_out) OVER draws <> max(held_out) OVER draws AS has_switched
    FROM trial_assignments
    WINDOW draws AS (PARTITION BY customer_id, campaign_id)
    QUALIFY row_number() OVER (draws ORDER BY assigned_at, assignment_id) = 1
), outcomes AS (
    SELECT campaign_id, held_out AS is_held_out, has_switched, EXISTS (
        FROM trial_product_events AS opening
        WHERE opening.customer_id = subjects.customer_id
          AND product_family = 'account' AND event_type = 'opened'
          AND event_ts BETWEEN assigned_at AND assigned_at + INTERVAL 720 HOUR
    ) AS converted
    FROM subjects
), arms AS (
    SELECT campaign_id,
           count(*) FILTER (NOT is_held_out) AS treated, count(*) FILTER (is_held_out) AS held_out,
           count(*) FILTER (converted AND NOT is_held_out) AS treated_accounts,
           count(*) FILTER (converted AND is_held_out) AS held_out_accounts,
           count(*) FILTER (has_switched) AS switched,
           treated_accounts / nullif(treated, 0) AS p, held_out_accounts / nullif(held_out, 0) AS q
    FROM outcomes GROUP BY campaign_id
)
SELECT * EXCLUDE (p, q), p - q AS lift, (p - q) * treated AS incremental_accounts,
       sqrt(p * (1 - p) / treated + q * (1 - q) / held_out) AS std_error
FROM arms

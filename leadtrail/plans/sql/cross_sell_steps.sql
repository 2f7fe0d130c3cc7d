WITH gains AS (
    SELECT customer_id, product_family, min(event_ts) AS gained_ts, min(event_date) AS gained_date,
           list_position(['account', 'card', 'loan', 'mortgage'], product_family) AS precedence
    FROM $dated_products
    WHERE stage IN ('account opened', 'card opened', 'loan approved', 'mortgage approved')
    GROUP BY ALL
), steps AS (
    SELECT product_family AS from_family, lead(product_family, 1, 'none') OVER onward AS to_family,
           lead(gained_date) OVER onward - gained_date AS took
    FROM gains
    WINDOW onward AS (PARTITION BY customer_id ORDER BY gained_ts, precedence)
)
SELECT from_family, to_family, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY from_family) AS "share", avg(took) AS mean_days
FROM steps
GROUP BY from_family, to_family

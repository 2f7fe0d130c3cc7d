WITH spells AS (
    SELECT *, least(applied_date + 30, next_date, (
        SELECT min(event_date) FROM $dated_products AS answer
        WHERE answer.customer_id = asked.customer_id
          AND answer.product_family = asked.product_family
          AND event_type = 'approved' AND event_ts >= applied_ts
    )) AS closed_date
    FROM $credit_applications AS asked
)
SELECT product_family, applied_date + waited::INT AS "day", count(*) AS open_applications,
       coalesce(sum(applied_amount), 0) AS open_amount, max(waited) AS oldest_days
FROM (SELECT *, unnest(range(closed_date - applied_date)) AS waited FROM spells)
WHERE "day" <= (SELECT max(event_date) FROM $dated_products)
GROUP BY ALL

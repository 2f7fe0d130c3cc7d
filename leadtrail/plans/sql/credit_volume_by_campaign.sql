WITH spend AS (
    SELECT campaign_id, coalesce(sum(cost), 0) AS cost FROM raw_marketing_events GROUP BY ALL
), credit AS (
    SELECT customer_id, campaign_id, product_family, amount
    FROM $dated_products JOIN $first_lead_events USING (customer_id)
    WHERE stage IN ('loan approved', 'mortgage approved')
      AND customer_id IN (SELECT customer_id FROM raw_customers)
)
SELECT campaign_id, cost, count(DISTINCT customer_id) AS borrowers,
       coalesce(sum(amount) FILTER (product_family = 'loan'), 0) AS loan_amount,
       coalesce(sum(amount) FILTER (product_family = 'mortgage'), 0) AS mortgage_amount,
       CASE WHEN cost > 0 THEN coalesce(sum(amount), 0)::DOUBLE / cost::DOUBLE END
           AS amount_per_cost
FROM spend LEFT JOIN credit USING (campaign_id)
GROUP BY campaign_id, cost

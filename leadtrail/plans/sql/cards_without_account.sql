SELECT customer_id, min(event_ts) AS first_card_ts
FROM $dated_products ANTI JOIN $conversions USING (customer_id)
WHERE stage = 'card opened'
GROUP BY customer_id

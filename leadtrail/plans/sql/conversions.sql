-- Each customer's first account opening.
SELECT customer_id, min(event_ts) AS account_opened_ts, min(event_date) AS account_opened_date
FROM $dated_products WHERE stage = 'account opened' GROUP BY customer_id

-- The first date of each product stage, for every customer with a product event.
SELECT customer_id,
       min(event_date) FILTER (stage = 'account opened') AS account_opened,
       min(event_date) FILTER (stage = 'card opened') AS card_opened,
       min(event_date) FILTER (stage = 'loan applied') AS loan_applied,
       min(event_date) FILTER (stage = 'loan approved') AS loan_approved,
       min(event_date) FILTER (stage = 'mortgage applied') AS mortgage_applied,
       min(event_date) FILTER (stage = 'mortgage approved') AS mortgage_approved
FROM $dated_products
GROUP BY customer_id

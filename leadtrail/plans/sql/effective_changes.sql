-- Of one customer's changes at one instant, the last in the log.
SELECT DISTINCT ON (customer_id, changed_at) * FROM customer_changes
ORDER BY customer_id, changed_at, change_id DESC

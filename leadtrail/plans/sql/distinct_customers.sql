-- One row per listed id.
SELECT DISTINCT ON (customer_id) * FROM raw_customers
ORDER BY customer_id, created_date DESC, age_band DESC, residency DESC, segment DESC

SELECT customer_id, created_date, age_band, residency, segment FROM raw_customers

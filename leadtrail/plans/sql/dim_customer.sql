SELECT * EXCLUDE (created_date), created_date FROM $raw_customers

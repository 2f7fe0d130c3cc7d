FROM $dim_customer ANTI JOIN customer_changes USING (customer_id)
UNION ALL
SELECT customer_id, age_band, residency, segment, created_date
FROM customer_changes
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND op <> 'delete'

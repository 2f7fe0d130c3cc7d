WITH states AS (
    SELECT *, CASE WHEN op IS DISTINCT FROM 'delete'
                   THEN [age_band, residency, segment, created_date::VARCHAR] END AS record
    FROM (FROM $distinct_customers UNION ALL BY NAME FROM $effective_changes)
), turns AS (
    FROM states
    QUALIFY record IS DISTINCT FROM
            lag(record) OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
)
SELECT customer_id, count(record) OVER onward AS "version", age_band, residency, segment,
       created_date, changed_at AS valid_from, lead(changed_at) OVER onward AS valid_to,
       valid_to IS NULL AS is_current
FROM turns
WINDOW onward AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
QUALIFY record IS NOT NULL

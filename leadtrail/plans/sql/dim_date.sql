SELECT strftime(seen, '%Y%m%d') AS date_id, seen AS "date", month(seen) AS "month",
       year(seen) AS "year", strftime(seen, '%U')::BIGINT AS "week"
FROM (
    SELECT created_date AS seen FROM raw_customers
    UNION SELECT event_date FROM $dated_marketing
    UNION SELECT event_date FROM $dated_products
)

-- The date of the latest event of either kind.
SELECT max(event_date)
FROM (SELECT event_date FROM $dated_marketing UNION ALL SELECT event_date FROM $dated_products)

SELECT fields[1] AS customer_id, fields[2]::DATE AS created_date, fields[3] AS age_band,
       fields[4] AS residency, fields[5] AS segment
FROM $loadable_lines
WHERE feed = 'customer'

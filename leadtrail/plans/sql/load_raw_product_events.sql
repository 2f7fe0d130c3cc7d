SELECT timezone('UTC', fields[1]::TIMESTAMP) AS event_ts, fields[2] AS customer_id,
       fields[3] AS product_family, fields[4] AS event_type,
       nullif(fields[5], '')::DECIMAL(38, 9) AS amount, fields[1][:10]::DATE AS event_date
FROM $loadable_lines
WHERE feed = 'product'

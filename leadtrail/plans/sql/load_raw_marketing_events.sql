SELECT timezone('UTC', fields[1]::TIMESTAMP) AS event_ts, fields[2] AS customer_id,
       fields[3] AS campaign_id, fields[4] AS source, fields[5] AS channel, fields[6] AS device,
       fields[7] AS event_type, nullif(fields[8], '')::DECIMAL(38, 9) AS cost,
       fields[1][:10]::DATE AS event_date
FROM $loadable_lines
WHERE feed = 'marketing'

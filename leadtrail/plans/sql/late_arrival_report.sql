WITH arrivals AS (
    SELECT feed, timezone('UTC', loaded_at)::DATE AS load_date,
           timezone('UTC', event_ts)::DATE AS event_date,
           floor((epoch_us(loaded_at) - epoch_us(event_ts)) / 1e6)::BIGINT AS delay,
           count(*) OVER (PARTITION BY feed, record_id) AS copies
    FROM (
        SELECT 'marketing' AS feed, record_id, loaded_at, event_ts FROM new_marketing_events
        UNION ALL SELECT 'product', record_id, loaded_at, event_ts FROM new_product_events
    )
    QUALIFY row_number() OVER (PARTITION BY feed, record_id ORDER BY loaded_at) = 1
)
SELECT feed, load_date, count(*) AS records, sum(copies - 1)::BIGINT AS extra_copies,
       count(*) FILTER (delay > 86400) AS late_records, count(DISTINCT event_date) AS event_days,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
       list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS p99_delay,
       max(delay) AS max_delay
FROM arrivals
GROUP BY feed, load_date

WITH steps AS (
    SELECT * FROM (SELECT DISTINCT customer_id, converted, event_ts, source FROM $journey_touches)
    QUALIFY source IS DISTINCT FROM
            lag(source) OVER (PARTITION BY customer_id ORDER BY event_ts, source)
), endings AS (
    SELECT converted, list(source ORDER BY event_ts DESC, source DESC)[:5] AS newest_first
    FROM steps GROUP BY customer_id, converted
)
SELECT array_to_string(list_reverse(newest_first), ' > ') AS "path", count(*) AS customers,
       count(*) FILTER (converted) AS conversions, avg(converted::INT) AS conversion_rate
FROM endings
GROUP BY ALL

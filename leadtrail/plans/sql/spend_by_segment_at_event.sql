SELECT timezone('UTC', event_ts)::DATE AS event_date,
       CASE WHEN op IS NULL THEN listed.segment WHEN op <> 'delete' THEN changed.segment END
           AS segment,
       count(*) AS events, count(*) FILTER (event_type = 'lead') AS leads,
       coalesce(sum(cost), 0) AS cost
FROM $all_marketing AS touch
ASOF LEFT JOIN $effective_changes AS changed
    ON changed.customer_id = touch.customer_id AND event_ts >= changed_at
LEFT JOIN $distinct_customers AS listed ON listed.customer_id = touch.customer_id
GROUP BY 1, 2

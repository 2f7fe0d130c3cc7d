SELECT date_id, count(*) AS fact_rows, sum(COLUMNS('impressions|clicks|leads'))::BIGINT,
       sum(cost) AS cost, rebuilt
FROM (
    SELECT *, false AS rebuilt FROM $fact_marketing_daily
    UNION ALL BY NAME SELECT *, true AS rebuilt FROM $merge_marketing_daily
)
WHERE rebuilt = (date_id BETWEEN '20250301' AND '20250331')
GROUP BY ALL
